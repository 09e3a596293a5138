"""Handing whole texts to numpy, a bounded slice of rows at a time."""

from __future__ import annotations

import ctypes
import re
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from greenlane.functions.logic import as_column, unique_column_name
from greenlane.llm.arrays import expand_ranges, lengths_to_segment_ids, span_hashes
from greenlane.shipping import ship_package

# A slice holds about this much text, and always whole texts.
SLICE_BYTES = 1 << 20

# Spark's own default of 64 MB is held several times over, and outside the heap.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8_000_000


def byte_class(pattern: bytes) -> np.ndarray:
    """Tell for each byte value whether it matches the pattern."""
    return np.array(
        [re.fullmatch(pattern, bytes([value])) is not None for value in range(256)]
    )


NOT_WHITE_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


@dataclass(frozen=True)
class Spans:
    """Ascending ranges of ``data``; those from ``bounds[i]`` to ``bounds[i + 1]`` lie in text i."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The text of each span."""
        return lengths_to_segment_ids(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each span's bytes."""
        return span_hashes(self.data, self.starts, self.ends)

    def count_by_text(self, chosen: np.ndarray) -> np.ndarray:
        """Count in each text the spans that are chosen by a mask or by their positions."""
        return np.bincount(self.owners[chosen], minlength=len(self.counts))

    def window_starts(self, width: int) -> np.ndarray:
        """The positions at which ``width`` consecutive spans lie in one text."""
        return expand_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))


@dataclass(frozen=True)
class Texts:
    """The UTF-8 bytes of several texts, end to end; text i starts at ``offsets[i]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, before: str = "", after: str = "\n") -> Texts:
        """Lay out strings between two marks. The line break keeps their words apart."""
        marked = pc.binary_join_element_wise(before, texts.cast(pa.string()), after, "")
        _, offsets, data = marked.buffers()
        offsets = np.frombuffer(offsets, np.int32, len(marked) + 1).astype(np.int64)
        return cls(np.frombuffer(data, np.uint8, offsets[-1]), offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        """Assign ascending ranges to the texts in which they start."""
        return Spans(self.data, starts, ends, np.searchsorted(starts, self.offsets))

    def runs(self, members: np.ndarray) -> Spans:
        """Find the longest runs of a ``byte_class``, which must not hold the line break."""
        edges = np.flatnonzero(np.diff(members.take(self.data), prepend=False))
        return self.spans(edges[0::2], edges[1::2])

    def count_bytes(self, members: np.ndarray) -> np.ndarray:
        """Count in each text the bytes of a ``byte_class``."""
        return np.diff(
            np.searchsorted(np.flatnonzero(members.take(self.data)), self.offsets)
        )


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Hash whole strings, as ``Spans.hashes`` does those that it finds in a text."""
    texts = Texts.of(strings, after="")
    return span_hashes(texts.data, texts.offsets[:-1], texts.offsets[1:])


def sanitize_text(text: Column | str) -> Column:
    """The text, with null read as empty and with a replacement for any byte that is not UTF-8."""
    return coalesce(make_valid_utf8(as_column(text).cast("string")), lit(""))


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut an array into runs of the texts that start within the same ``slice_bytes``."""
    sizes = pc.binary_length(texts).to_numpy() + 1
    _, firsts = np.unique((np.cumsum(sizes) - sizes) // slice_bytes, return_index=True)
    return map(slice, firsts.tolist(), [*firsts[1:].tolist(), len(texts)])


def prepare_workers(spark: SparkSession) -> None:
    """Give the Python workers this package, and small batches unless the session names a size."""
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def release_memory() -> None:
    """Hand freed memory back to the system. A worker outlives its task, and would keep it all."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def text_column(
    compute: Callable[..., pa.Array],
    result_type: str,
    text: Column | str,
    *others: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``compute`` to Arrow slices of a text column and of others. Null texts are empty."""

    def by_slices(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for rows in iter_slices(columns[0], slice_bytes):
                yield compute(*(column[rows] for column in columns))
            pa.default_memory_pool().release_unused()

    prepare_workers(SparkSession.active())
    by_slices.__name__ = compute.__name__
    return arrow_udf(by_slices, result_type)(sanitize_text(text), *others)


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Turn each partition into other rows, by a function that may use this package."""
    prepare_workers(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, in place of any that have their names."""
    holder = unique_column_name(rows, "fields")
    held = rows.withColumn(holder, struct)
    names = held.schema[holder].dataType.names
    return held.withColumns({name: col(holder)[name] for name in names}).drop(holder)
