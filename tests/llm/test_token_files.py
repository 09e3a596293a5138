"""Tests for token file round trips and corruption detection."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from greenlane.errors import SourceError
from greenlane.llm.queries import token_file_round_trip
from greenlane.llm.rans import CorruptDataError, FrequencyTable
from greenlane.llm.token_blocks import TokenBlock
from greenlane.llm.token_files import read_token_files, write_token_files
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents,
    packed,
    prose,
    read_table_rows,
    with_extra_columns,
)
from tests.support import to_tuples


@settings(deadline=None, max_examples=40)
@given(st.lists(st.integers(0, 70_000), max_size=8), st.integers(1, 400))
def test_rans_round_trips_arbitrary_symbols(pattern, repeats):
    symbols = np.array(pattern * repeats, np.uint32)
    table = FrequencyTable.from_counts(np.bincount(symbols, minlength=1))
    assert (
        table.decode(*table.encode(symbols), len(symbols)).tolist() == symbols.tolist()
    )


def test_encoded_size_is_close_to_entropy():
    symbols = np.random.default_rng(0).zipf(1.3, 300_000) % 40_000
    counts = np.bincount(symbols)
    entropy_bytes = -np.log2(counts[symbols] / len(symbols)).sum() / 8
    states, words = FrequencyTable.from_counts(counts).encode(symbols)
    assert len(states) > 100
    assert states.nbytes + words.nbytes < 1.03 * entropy_bytes


def test_block_detects_corrupt_bytes_and_mismatched_frequency_table():
    ids = np.arange(60) % 7
    table = FrequencyTable.from_counts(np.bincount(ids))
    content = TokenBlock(5, pa.array([1, None]), np.array([20, 40]), ids).to_bytes(
        table
    )
    assert TokenBlock.from_bytes(content, table).doc_ids.to_pylist() == [1, None]
    for offset in range(len(content)):
        corrupted = (
            content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]
        )
        with pytest.raises(CorruptDataError):
            TokenBlock.from_bytes(corrupted, table)
    with pytest.raises(CorruptDataError, match="another frequency table"):
        TokenBlock.from_bytes(content, FrequencyTable.from_counts(np.ones(9, int)))


def test_edge_case_rows_round_trip_in_order(
    spark, many_slices, tmp_path, vocabulary, tokenizer
):
    input_rows = EDGE_CASE_ROWS + [(-i, prose(i, 50)) for i in range(1, 200)]
    documents = with_extra_columns(make_documents(spark, input_rows), "start", "range")
    write_token_files(
        documents, str(tmp_path), vocabulary, end_id=2, block_text_bytes=2_000
    )
    rows = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )

    encoded = [
        tokenizer.encode(text or "", add_special_tokens=False).ids
        for _, text in input_rows
    ]
    expected = [
        (row[0], packed([*ids, 2]))
        for row, ids in zip(input_rows, encoded, strict=True)
    ]
    assert Counter((row.doc_id, row.token_ids) for row in rows) == Counter(expected)
    assert [row.doc_id for row in rows[2:]] == sorted(
        i for i, _ in input_rows if i is not None
    )
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows[:-1]]),
    ]
    assert len(list(tmp_path.glob("tokens-*.rans"))) > 1

    # Deliberately truncate one file to trigger a checksum failure.
    last_file = max(tmp_path.glob("tokens-*.rans"))
    last_file.write_bytes(last_file.read_bytes()[:-1])
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, str(tmp_path)).collect()


def test_directory_is_write_once_and_unreadable_until_complete(
    spark, tmp_path, vocabulary
):
    with pytest.raises(SourceError):
        read_token_files(spark, str(tmp_path))
    write_token_files(make_documents(spark, []), str(tmp_path), vocabulary, end_id=2)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents(spark, []), str(tmp_path), vocabulary, end_id=2
        )


def test_round_trip_query_matches_reference_tokenizer(spark, sample_tables, tokenizer):
    expected, start = [], 0
    for row in sorted(
        read_table_rows(sample_tables, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 2]
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(packed(ids))))
        start += len(ids)
    assert sorted(to_tuples(token_file_round_trip(spark, sample_tables))) == expected
