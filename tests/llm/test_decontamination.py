"""Test benchmark contamination detection against a brute-force sliding-window search."""

import random
import re
from collections import Counter

import duckdb
import pytest

from greenlane.definitions import load_sql_definition
from greenlane.llm.decontamination import (
    WORD_PATTERN,
    ContaminationRule,
    mark_contamination,
    remove_contaminated,
    remove_passages,
)
from greenlane.llm.queries import benchmark_overlap
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_extra_columns,
)
from tests.support import assert_same_table, to_multiset, make_dataframe

ITEMS_DDL = "item_id long, text string"


def extract_words(text):
    return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())


def reference_contamination(text, items, window_words):
    words = extract_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, extract_words(item_text)) for item_id, item_text in items
    ):
        size = min(window_words, len(item_words))
        windows = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        }
        for start in range(len(words) - size + 1 if size else 0):
            if tuple(words[start : start + size]) in windows:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    item_ids_csv = ",".join(sorted(map(str, matched_ids - {None})))
    return (
        len(words),
        len(hit_positions),
        item_ids_csv,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("max_bytes", [1 << 20, 1_000], ids=["whole", "in parts"])
def test_contamination_matches_brute_force_search(spark, max_bytes):
    rng = random.Random(0)

    def make_random_text(max_fragments):
        return "".join(
            rng.choices(
                ["a ", "A,", "b\n", "É ", "é-"], k=rng.randint(2, max_fragments)
            )
        )

    items = [(n, make_random_text(9)) for n in range(5, 15)]
    items += [
        (None, "x"),
        (1, None),
        (2, "?!"),
        (3, "12 345"),
        (3, EDGE_CASE_TEXTS[-1][-80:]),
        items[0],
    ]
    rows = EDGE_CASE_ROWS + [(n, make_random_text(30)) for n in range(100, 300)]
    documents = with_extra_columns(make_documents(spark, rows), "n_hit", "_findings")
    rule = ContaminationRule(window_words=5, max_broadcast_bytes=max_bytes)
    marked_df = mark_contamination(
        documents, make_dataframe(spark, items, ITEMS_DDL), rule
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "array_join(item_ids, ',')",
        "contaminated",
        "_findings",
    )
    assert to_multiset(marked_df) == Counter(
        (n, *reference_contamination(text, items, 5), "_findings") for n, text in rows
    )


def test_drops_documents_at_five_percent_overlap_and_always_removes_passages(spark):
    benchmark = make_dataframe(spark, [(1, "Zürich, please")], ITEMS_DDL)
    texts = [f"é zürich PLEASE! {prose(1, 37)}", f"{prose(2, 39)} zürich please", None]
    rows = list(enumerate(texts, start=1))
    extra_columns = ("contaminated", "others", "a.b")
    documents = with_extra_columns(make_documents(spark, rows), *extra_columns)
    assert to_multiset(remove_contaminated(documents, benchmark)) == {
        row + extra_columns: 1 for row in rows[1:]
    }
    cleaned_rows = [(1, f"é ! {prose(1, 37)}"), (2, f"{prose(2, 39)} "), (3, None)]
    assert to_multiset(remove_passages(documents, benchmark)) == {
        row + extra_columns: 1 for row in cleaned_rows
    }


def test_handles_empty_tables(spark):
    documents = make_documents(spark, EDGE_CASE_ROWS)
    assert to_multiset(
        remove_contaminated(documents, make_dataframe(spark, [], ITEMS_DDL))
    ) == to_multiset(documents)
    assert not to_multiset(
        remove_passages(
            make_documents(spark, []), make_dataframe(spark, [(1, "a")], ITEMS_DDL)
        )
    )


def test_overlap_query_matches_sql_definition(spark, sample_tables):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_tables}/{name}.parquet'"
            )
        expected = connection.sql(
            load_sql_definition("benchmark_overlap")
        ).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(benchmark_overlap(spark, sample_tables).toArrow(), expected)
