"""BPE encoding and decoding, with chunk deduplication so shared passages are encoded once.

Only chunk digests, shared chunks and the documents that contain them are shuffled. All other
documents are encoded in their input partitions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, collect_list, count, struct, xxhash64

from greenlane.functions.logic import unique_column_name
from greenlane.llm.arrays import binary_array, lengths_to_offsets, struct_array
from greenlane.llm.chunks import (
    chunk_digest,
    split_into_chunks,
    encode_pieces,
    repair_chunk_boundaries,
)
from greenlane.llm.texts import (
    map_batches,
    prepare_workers,
    iter_slices,
    text_column,
    sanitize_text,
    with_struct_fields,
)
from greenlane.llm.vocabulary import Vocabulary
from greenlane.operators.joins import spread_join
from greenlane.operators.presence import bitmap_filtered_join, split_by_presence
from greenlane.sources.scratch import materialise


def encode_documents(
    documents: DataFrame, vocabulary: Vocabulary, decode: bool = False
) -> DataFrame:
    """Tokenize ``text``, producing the same ids as running the tokenizer on each full text.

    Adds or replaces the columns ``token_ids`` (packed little-endian uint32), ``n_tokens``,
    ``n_chunks``, ``n_shared_chunks`` and, if ``decode`` is set, ``decoded_text``. All rows are
    preserved, including duplicates, and no other column is read. Null text is treated as empty and
    produces no ids. Long texts are never truncated.
    """
    broadcast_vocabulary = documents.sparkSession.sparkContext.broadcast(vocabulary)
    key_col = unique_column_name(documents, "text_key")
    chunks_col = unique_column_name(documents, "shared_chunks")
    texts = documents.select(
        _text_key().alias("text_key"), sanitize_text("text").alias("text")
    )
    shared_by_text = _encode_shared_chunks(texts, broadcast_vocabulary).toDF(
        key_col, chunks_col
    )

    def encode(strings: pa.Array, shared_chunks: pa.ListArray) -> pa.Array:
        return _assemble_token_ids(
            broadcast_vocabulary.value, strings, shared_chunks, decode
        )

    schema = "token_ids binary, n_tokens long, n_chunks long, n_shared_chunks long"
    schema += ", decoded_text string" if decode else ""
    encoded = text_column(encode, schema, "text", chunks_col)
    joined = bitmap_filtered_join(
        documents.withColumn(key_col, _text_key()), shared_by_text, [key_col], "left"
    )
    return with_struct_fields(joined, encoded).drop(key_col, chunks_col)


def decode_ids(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode packed ``token_ids``, including special tokens. Null decodes to an empty string."""
    spark = SparkSession.active()
    broadcast_vocabulary = spark.sparkContext.broadcast(vocabulary)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            packed = batch.fill_null(b"")
            for row_slice in iter_slices(packed):
                yield broadcast_vocabulary.value.decode(
                    *_unpack_token_ids(packed[row_slice].to_pylist(), "<u4")
                )

    prepare_workers(spark)
    return arrow_udf(decode, "string")(token_ids)


def _text_key() -> Column:
    """Build the chunk-to-document join key. Collisions are harmless: chunks are matched by digest."""
    return xxhash64(sanitize_text("text"))


def _explode_chunks(texts: DataFrame, with_content: bool) -> DataFrame:
    """Return one row per chunk with ``text_key``, ``digest`` and optionally the ``chunk`` bytes."""

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                chunks_by_text = [
                    text.chunks()
                    for text in split_into_chunks(batch["text"][row_slice])
                ]
                chunks = [
                    chunk for text_chunks in chunks_by_text for chunk in text_chunks
                ]
                keys = np.repeat(
                    batch["text_key"][row_slice].to_numpy(),
                    list(map(len, chunks_by_text)),
                )
                columns = {"text_key": keys, "digest": list(map(chunk_digest, chunks))}
                yield pa.record_batch(
                    {**columns, "chunk": chunks} if with_content else columns
                )

    schema = "text_key long, digest binary" + (", chunk binary" if with_content else "")
    return map_batches(texts, chunk_batches, schema)


def _encode_shared_chunks(
    texts: DataFrame, vocabulary: Broadcast[Vocabulary]
) -> DataFrame:
    """Encode each duplicated chunk once and collect the digests and token ids per ``text_key``."""
    occurrences = materialise(_explode_chunks(texts, with_content=False))
    digest_counts = occurrences.groupBy("digest").agg(
        F.min("text_key").alias("text_key"), count("*").alias("occurrences")
    )
    representatives = materialise(
        digest_counts.filter("occurrences > 1").select("text_key", "digest")
    )
    chunk_refs = materialise(
        bitmap_filtered_join(
            occurrences, representatives, ["digest"], "left_semi"
        ).distinct()
    )

    source_texts, _ = split_by_presence(texts, representatives, ["text_key"])
    source_chunks = _explode_chunks(source_texts, with_content=True)
    candidates, _ = split_by_presence(
        source_chunks, representatives, ["text_key", "digest"]
    )
    chunks = candidates.select("digest", "chunk").dropDuplicates(["digest"])
    chunks = chunks.join(representatives, "digest", "left_semi")

    def encode(strings: pa.Array) -> pa.Array:
        return binary_array(*vocabulary.value.encode(strings))

    ids = text_column(encode, "binary", "chunk")
    joined = spread_join(
        chunk_refs, chunks.select("digest", ids.alias("ids")), ["digest"], "left"
    )
    return joined.groupBy("text_key").agg(collect_list(struct("digest", "ids")))


def _assemble_token_ids(
    vocabulary: Vocabulary, strings: pa.Array, shared_chunks: pa.ListArray, decode: bool
) -> pa.StructArray:
    """Encode the chunks missing from ``shared_chunks`` and merge the token ids of each text."""
    digests, ids = shared_chunks.flatten().flatten()
    ids_by_digest = dict(zip(digests.to_pylist(), ids.to_pylist(), strict=True))
    texts = split_into_chunks(strings)
    chunks_by_text = [text.chunks() for text in texts]
    shared_ids = {
        chunk: ids_by_digest.get(chunk_digest(chunk))
        for chunks in chunks_by_text
        for chunk in chunks
    }
    unshared_ids = encode_pieces(
        vocabulary, (chunk for chunk, ids in shared_ids.items() if ids is None)
    )

    encoded = shared_ids | unshared_ids
    packed = repair_chunk_boundaries(
        vocabulary,
        texts,
        [[encoded[chunk] for chunk in chunks] for chunks in chunks_by_text],
    )
    ids, offsets = _unpack_token_ids(packed, vocabulary.id_type)
    return struct_array(
        token_ids=binary_array(ids.astype("<u4"), offsets),
        n_tokens=np.diff(offsets),
        n_chunks=np.array([len(chunks) for chunks in chunks_by_text]),
        n_shared_chunks=np.array(
            [
                sum(chunk not in unshared_ids for chunk in chunks)
                for chunks in chunks_by_text
            ]
        ),
        **({"decoded_text": vocabulary.decode(ids, offsets)} if decode else {}),
    )


def _unpack_token_ids(
    packed: list[bytes], id_type: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(b"".join(packed), id_type)
    return (
        ids,
        lengths_to_offsets(np.fromiter(map(len, packed), np.int64)) // ids.itemsize,
    )
