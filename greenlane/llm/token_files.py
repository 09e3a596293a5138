"""Read and write a corpus as entropy-coded token files in parallel.

Token folder layout::

    frequencies.bin        frequency table shared by all blocks, computed over every token
    tokens-<start>.rans    concatenated blocks; sorting the files by name gives corpus order
    index/                 Parquet index of block locations, one row per block, written last
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from greenlane.errors import SourceError
from greenlane.llm.arrays import binary_array, list_array, lengths_to_offsets
from greenlane.llm.rans import FrequencyTable
from greenlane.llm.task_files import create_empty_folder, open_file, publishing
from greenlane.llm.texts import map_batches, iter_slices, sanitize_text
from greenlane.llm.token_blocks import TokenBlock
from greenlane.llm.vocabulary import Vocabulary
from greenlane.session import shuffle_partitions
from greenlane.sources.files import Folder, with_success_marker
from greenlane.sources.scratch import materialise

FREQUENCIES_FILE = "frequencies.bin"
INDEX_FOLDER = "index"
INDEX_SCHEMA = "file string, offset long, size long, start long, n_tokens long"
BLOCK_TEXT_BYTES = 4 << 20

# Each staged row is a multi-megabyte block, so Parquet must check its buffer size after every row.
_STAGING_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def write_token_files(
    documents: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    end_id: int,
    block_text_bytes: int = BLOCK_TEXT_BYTES,
) -> None:
    """Tokenise each ``text``, append ``end_id``, and write the token ids in ``doc_id`` order.

    A null or empty text produces only ``end_id``. Long texts are not split, so blocks can exceed
    the target size. Every row is written: null ``doc_id`` values sort first, and ties are broken
    by a hash of the text. Other columns are ignored. Empty input produces a folder with no token
    files. ``path`` must be new or empty.
    """
    if not 0 <= end_id < vocabulary.size:
        raise ValueError(f"{end_id} is not an id of the vocabulary")
    sc = documents.sparkSession.sparkContext
    folder_uri = create_empty_folder(documents.sparkSession, path)
    id_type = vocabulary.id_type
    staged = _build_uncompressed_blocks(documents, vocabulary, end_id, block_text_bytes)
    staged = materialise(staged, _STAGING_OPTIONS)

    frequency_table = FrequencyTable.from_counts(_count_token_ids(staged, vocabulary))
    with publishing(folder_uri, FREQUENCIES_FILE) as stream:
        stream.write(frequency_table.to_bytes())
    table_bc = sc.broadcast(frequency_table)
    range_starts_bc = sc.broadcast(_range_start_offsets(staged))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = _iter_staged_blocks(batches, range_starts_bc.value, id_type)
        for start, run in itertools.groupby(
            _with_run_starts(blocks), lambda pair: pair[0]
        ):
            file_name = f"tokens-{start:020d}.rans"
            yield _write_file(
                folder_uri, file_name, (block for _, block in run), table_bc.value
            )

    index = map_batches(staged, write_partition, INDEX_SCHEMA)
    with_success_marker(index.write).parquet(f"{path}/{INDEX_FOLDER}")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` for every stored document.

    ``start`` is the document's token offset in the corpus, and ``token_ids`` holds little-endian
    unsigned 32-bit integers. An incomplete folder raises ``SourceError``, and a corrupt block
    fails the job.
    """
    folder = Folder(spark, path)
    if not (folder / INDEX_FOLDER).is_complete():
        raise SourceError(f"{path} holds no complete token files")
    folder_uri = folder.uri
    with open_file(f"{folder_uri}/{FREQUENCIES_FILE}") as stream:
        table_bc = spark.sparkContext.broadcast(
            FrequencyTable.from_bytes(stream.read())
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            with open_file(f"{folder_uri}/{entry['file']}") as file:
                content = file.read_at(entry["size"], entry["offset"])
            block = TokenBlock.from_bytes(content, table_bc.value)
            offsets = lengths_to_offsets(block.lengths)
            yield pa.record_batch(
                {
                    "doc_id": block.doc_ids,
                    "start": block.start + offsets[:-1],
                    "n_tokens": block.lengths,
                    "token_ids": binary_array(block.ids, offsets),
                }
            )

    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/{INDEX_FOLDER}")
    partitioned = index.repartition(shuffle_partitions(spark), "start")
    return map_batches(
        partitioned,
        read_partition,
        "doc_id long, start long, n_tokens long, token_ids binary",
    )


def _build_uncompressed_blocks(
    documents: DataFrame, vocabulary: Vocabulary, end_id: int, block_text_bytes: int
) -> DataFrame:
    """Range-partition, sort and tokenise the documents, returning one row per block."""
    vocabulary_bc = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in batches:
            for rows in iter_slices(batch["text"], block_text_bytes):
                ids, offsets = vocabulary_bc.value.encode(batch["text"][rows])
                ids = np.insert(ids, offsets[1:], end_id)
                single_list_offsets = np.array([0, len(offsets) - 1])
                yield pa.record_batch(
                    {
                        "range": batch["range"][:1],
                        "ids_before": [token_offset],
                        "n_tokens": [len(ids)],
                        "doc_ids": list_array(
                            batch["doc_id"][rows], single_list_offsets
                        ),
                        "lengths": list_array(
                            np.diff(offsets) + 1, single_list_offsets
                        ),
                        "ids": [ids.tobytes()],
                    }
                )
                token_offset += len(ids)

    texts = documents.select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    sort_keys = ["doc_id", xxhash64("text")]
    partitioned = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    schema = (
        "range int, ids_before long, n_tokens long, "
        "doc_ids array<long>, lengths array<long>, ids binary"
    )
    return map_batches(
        partitioned.withColumn("range", spark_partition_id()), encode_partition, schema
    )


def _count_token_ids(staged: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Count the occurrences of each token id in the corpus."""
    vocab_size = vocabulary.size
    id_type = vocabulary.id_type

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for ids in itertools.chain.from_iterable(batch["ids"] for batch in batches):
            counts += np.bincount(
                np.frombuffer(ids.as_buffer(), id_type), minlength=vocab_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = map_batches(
        staged.select("ids"), count_tokens, "id long, count long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _range_start_offsets(staged: DataFrame) -> dict[int, int]:
    """Return the starting token offset of each range. There is one range per shuffle partition."""
    sizes = dict(sorted(staged.groupBy("range").sum("n_tokens").collect()))
    return dict(
        zip(sizes, itertools.accumulate(sizes.values(), initial=0), strict=False)
    )


def _iter_staged_blocks(
    batches: Iterable[pa.RecordBatch],
    range_starts: Mapping[int, int],
    id_type: np.dtype,
) -> Iterator[TokenBlock]:
    for row in itertools.chain.from_iterable(
        batch.to_struct_array() for batch in batches
    ):
        yield TokenBlock(
            start=range_starts[row["range"].as_py()] + row["ids_before"].as_py(),
            doc_ids=row["doc_ids"].values,
            lengths=row["lengths"].values.to_numpy(),
            ids=np.frombuffer(row["ids"].as_buffer(), id_type),
        )


def _with_run_starts(blocks: Iterable[TokenBlock]) -> Iterator[tuple[int, TokenBlock]]:
    """Pair each block with the starting token offset of its run of contiguous blocks."""
    run_start = run_end = None
    for block in blocks:
        if block.start != run_end:
            run_start = block.start
        run_end = block.start + len(block.ids)
        yield run_start, block


def _write_file(
    folder_uri: str,
    file_name: str,
    blocks: Iterable[TokenBlock],
    frequency_table: FrequencyTable,
) -> pa.RecordBatch:
    """Write contiguous blocks to one file and return their index rows."""
    entries = []
    with publishing(folder_uri, file_name) as stream:
        for block in blocks:
            location = {"file": file_name, "offset": stream.tell()}
            size = stream.write(block.to_bytes(frequency_table))
            entries.append(
                location
                | {"size": size, "start": block.start, "n_tokens": len(block.ids)}
            )
    return pa.RecordBatch.from_pylist(entries)
