"""Test that each pipeline stage filters out only the documents it targets."""

import pytest

import corpus_pipeline
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents,
    packed,
    read_table_rows,
    with_extra_columns,
)
from tests.support import to_multiset, make_dataframe, to_tuples


def test_each_stage_removes_only_its_target_document(spark, sample_tables):
    high_quality_ids = {
        row["doc_id"]
        for row in read_table_rows(sample_tables, "labels")
        if row["quality"]
    }
    rows = read_table_rows(sample_tables, "documents")
    words = " ".join(
        r["text"] for r in rows if r["doc_id"] in high_quality_ids and r["lang"] == "en"
    ).split()
    clean_rows = [(n, " ".join(words[n * 900 : (n + 1) * 900 : 3])) for n in range(6)]
    benchmark_text = max(
        (row["text"] for row in read_table_rows(sample_tables, "benchmark")), key=len
    )
    # One synthetic document for each filter stage to remove.
    target_by_stage = {
        "quality_classifier": (10, "!! ".join(words[:90]).upper()),
        "language_id": (11, " ".join(words[100:200]) + " " + "я" * 900),
        "near_dedup": (12, clean_rows[0][1] + " the end"),
        "decontamination": (13, " ".join(words[6_000:6_400:2]) + " " + benchmark_text),
    }
    remaining_rows = [*clean_rows, *target_by_stage.values()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_rows = to_tuples(
            stage(spark, make_documents(spark, remaining_rows), sample_tables)
        )
        remaining_rows.remove(target_by_stage[name])
        assert sorted(output_rows) == remaining_rows, name


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_does_not_modify_retained_rows(spark, sample_tables, name, stage, rows):
    base_df = make_dataframe(
        spark, [(*row, None) for row in rows], "doc_id long, text string, lang string"
    )
    docs = with_extra_columns(
        base_df, "score", "class_id", "n_words", "contaminated", "_fields"
    )
    result = stage(spark, docs, sample_tables)
    if name == "bpe":
        assert to_multiset(
            result.filter("ids_sha256 IS NOT NULL").select(*docs.columns)
        ) == to_multiset(docs)
    else:
        assert result.dtypes == docs.dtypes
        assert to_multiset(result) <= to_multiset(docs)


def test_pipeline_tokenizes_deduplicated_high_quality_documents(
    spark, sample_tables, tokenizer
):
    rows = corpus_pipeline.run(spark, sample_tables).collect()
    assert len({row.text for row in rows}) == len(rows)
    for row in rows:
        assert row.token_ids == packed(
            tokenizer.encode(row.text, add_special_tokens=False).ids
        )

    quality_by_id = {
        row["doc_id"]: row["quality"]
        for row in read_table_rows(sample_tables, "labels")
    }
    output_labels = [quality_by_id.get(row.doc_id) for row in rows]
    input_labels = list(quality_by_id.values())
    assert output_labels.count(1) > 0.8 * input_labels.count(1)
    assert output_labels.count(0) < 0.1 * input_labels.count(0)
