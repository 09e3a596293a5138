"""Test that chunked encoding produces the same token IDs and decoded text as the tokenizers library."""

import hashlib
import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from greenlane.llm import chunks
from greenlane.llm import vocabulary as vocabulary_module
from greenlane.llm.bpe import decode_ids, encode_documents
from greenlane.llm.chunks import (
    ChunkedText,
    split_into_chunks,
    encode_pieces,
    repair_chunk_boundaries,
)
from greenlane.llm.queries import bpe_round_trip
from greenlane.llm.vocabulary import WORD_BPE_FILE, Vocabulary
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents,
    packed,
    prose,
    read_table_rows,
    with_extra_columns,
)
from tests.support import to_tuples

EDGE_CASE_FRAGMENTS = [
    *" ;  ;   ;\n;\n\n;\t;\xa0;'s;';re;the;ing;A;é;Σ;7;!;...;漢;🙂;\x01;<|endoftext|>".split(
        ";"
    ),
    "\N{COMBINING ACUTE ACCENT}",
    " " * 30,
    "ab" * 20,
]


@pytest.mark.parametrize("file_name", [WORD_BPE_FILE, "byte_bpe_50k.json"])
def test_repairs_chunk_boundaries_at_arbitrary_offsets(file_name):
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], file_name)
    )
    vocabulary = Vocabulary.load(file_name)
    rng = random.Random(0)
    strings = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(10, 80)))
        for _ in range(1_500)
    ]
    texts = []
    for string in strings:
        char_offsets = sorted(rng.sample(range(1, len(string)), rng.randint(1, 6)))
        byte_offsets = [
            len(string[:offset].encode()) for offset in [0, *char_offsets, len(string)]
        ]
        texts.append(ChunkedText(string.encode(), byte_offsets))

    encoded = encode_pieces(
        vocabulary, (chunk for text in texts for chunk in text.chunks())
    )
    chunk_ids = [[encoded[chunk] for chunk in text.chunks()] for text in texts]
    expected = [
        reference_tokenizer.encode(string, add_special_tokens=False).ids
        for string in strings
    ]
    repaired = repair_chunk_boundaries(vocabulary, texts, chunk_ids)
    assert [memoryview(ids).cast("H").tolist() for ids in repaired] == expected
    assert repaired != [b"".join(ids) for ids in chunk_ids]


def test_shared_passage_reuses_chunks_at_different_offsets():
    passage = prose(1, 2_000)
    first, second = split_into_chunks(
        pa.array([prose(2, 77) + passage, passage + prose(3, 50)])
    )
    shared_chunks = set(first.chunks()) & set(second.chunks())
    assert sum(map(len, shared_chunks)) > 0.75 * len(passage)
    assert all(len(chunk) >= chunks.MIN_CHUNK_BYTES for chunk in first.chunks()[:-1])


def test_word_cache_eviction_preserves_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(vocabulary_module, "WORD_MEMORY_BYTES", 2_000)
    vocabulary = Vocabulary.load()
    for seed in range(5):
        ids, _ = vocabulary.encode(pa.array([prose(seed, 500)]))
        assert (
            ids.tolist()
            == tokenizer.encode(prose(seed, 500), add_special_tokens=False).ids
        )


def test_encodes_and_decodes_edge_case_rows(spark, vocabulary, tokenizer):
    documents = with_extra_columns(
        make_documents(spark, EDGE_CASE_ROWS), "n_tokens", "_text_key", "digest"
    )
    encoded_df = encode_documents(documents, vocabulary, decode=True)
    rows = encoded_df.withColumn("again", decode_ids("token_ids", vocabulary)).collect()

    assert sorted(((r.doc_id, r.text) for r in rows), key=repr) == sorted(
        EDGE_CASE_ROWS, key=repr
    )
    for row in rows:
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert (row.token_ids, row.n_tokens) == (packed(ids), len(ids))
        assert (
            row.decoded_text
            == row.again
            == tokenizer.decode(ids, skip_special_tokens=False)
        )
        assert (row["_text_key"], row.digest) == ("_text_key", "digest")
    rows_by_id = {row.doc_id: row for row in rows}
    assert rows_by_id[21].n_shared_chunks == rows_by_id[21].n_chunks > 1
    assert rows_by_id[8].n_shared_chunks == 0


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert encode_documents(make_documents(spark, []), vocabulary).collect() == []


def test_round_trip_query_matches_reference_tokenizer(spark, sample_tables, tokenizer):
    expected = {}
    for row in read_table_rows(sample_tables, "documents"):
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        payloads = (
            packed(ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected[row["doc_id"]] = len(ids), *(
            hashlib.sha256(payload).hexdigest() for payload in payloads
        )
    assert {
        row[0]: row[1:4] for row in to_tuples(bpe_round_trip(spark, sample_tables))
    } == expected
