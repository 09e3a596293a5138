"""Detection and removal of benchmark contamination in training texts.

The benchmark's word windows (n-grams) are broadcast as a set of hashes. Documents are scanned
without a shuffle, and every hash hit is verified against the window's words. Only A to Z are
lowercased, and a word is a run of ASCII letters, digits and non-ASCII characters.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    col,
    collect_set,
    concat_ws,
    explode,
    least,
    length,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from greenlane.functions.logic import unique_column_name
from greenlane.llm.arrays import (
    SortedHashes,
    covered,
    expand_ranges,
    list_array,
    lengths_to_offsets,
    span_strings,
    struct_array,
    window_hashes,
)
from greenlane.llm.texts import Spans, Texts, byte_class, text_column, sanitize_text
from greenlane.sources.scratch import materialise

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_WORD_BYTES = byte_class(WORD_PATTERN.encode())
_MATCHES_SCHEMA = (
    "struct<n_words: long, n_hit: long, hit_spans: array<struct<start: long, end: long>>, "
    "item_ids: array<string>>"
)


@dataclass(frozen=True)
class ContaminationRule:
    """Settings for contamination detection.

    A document is contaminated if matching windows cover at least ``1 / words_per_hit`` of its
    words. If the benchmark's windows exceed ``max_broadcast_bytes``, they are split into shards of
    about that size. Each shard takes one scan, and the result is the same.
    """

    window_words: int = 13
    words_per_hit: int = 20
    max_broadcast_bytes: int = 128 << 20


@dataclass(frozen=True)
class _WindowSet:
    """Distinct windows sorted by hash, with the ids of the benchmark items that contain each."""

    hashes: SortedHashes
    texts: pa.Array
    item_ids: pa.ListArray
    widths: list[int]


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Annotate each document with the overlap between its full ``text`` and the benchmark.

    ``benchmark`` must have ``item_id`` and ``text`` columns. An item shorter than the window size
    forms a single window, and an item without words is ignored. An item with a null id produces
    hits but is omitted from ``item_ids``.

    Adds or replaces the columns ``n_words``, ``n_hit`` (words inside a matching window),
    ``hit_spans`` (their half-open UTF-8 byte ranges), ``item_ids`` (distinct, sorted strings) and
    ``contaminated``. All rows are preserved. Null text has no words and is not contaminated.
    """
    windows = materialise(_benchmark_windows(benchmark, rule.window_words))
    entry_bytes = octet_length(concat_ws("", "window", "item_id")) + 24
    total_bytes = windows.agg(F.sum(entry_bytes)).first()[0] or 1
    n_shards = math.ceil(total_bytes / rule.max_broadcast_bytes)

    matches_col = unique_column_name(documents, "findings")
    marked = documents.withColumn(matches_col, lit(None).cast(_MATCHES_SCHEMA))
    for shard in range(n_shards):
        shard_windows = windows.filter(
            pmod(xxhash64("window", "item_id"), lit(n_shards)) == shard
        )
        window_set = documents.sparkSession.sparkContext.broadcast(
            _collect_windows(shard_windows)
        )
        marked = marked.withColumn(
            matches_col, _accumulate_matches(window_set, matches_col)
        )
        if shard < n_shards - 1:
            marked = materialise(marked)
            window_set.destroy()

    matches = col(matches_col)
    n_hit = matches["n_hit"]
    n_words = matches["n_words"]
    columns = {
        "n_words": n_words,
        "n_hit": n_hit,
        "hit_spans": matches["hit_spans"],
        "item_ids": sort_array(matches["item_ids"]),
        "contaminated": (n_hit > 0) & (n_hit * rule.words_per_hit >= n_words),
    }
    return marked.withColumns(columns).drop(matches_col)


def remove_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Filter out contaminated documents and return the rest unchanged."""
    marked = mark_contamination(_pack_other_columns(documents), benchmark, rule)
    return _unpack_other_columns(marked.filter(~col("contaminated")), documents.columns)


def remove_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return all documents with benchmark passages removed from ``text``. Nulls are preserved."""
    content = col("text").cast("binary")
    spans = col("hit_spans")
    starts = array_prepend(spans["end"], lit(0).cast("long"))
    ends = array_append(spans["start"], length(content).cast("long"))
    pieces = zip_with(
        starts, ends, lambda start, end: substring(content, start + 1, end - start)
    )
    cleaned_text = when(
        col("text").isNotNull(), array_join(pieces.cast("array<string>"), "")
    )
    marked = mark_contamination(_pack_other_columns(documents), benchmark, rule)
    return _unpack_other_columns(
        marked.withColumn("text", cleaned_text), documents.columns
    )


def _pack_other_columns(documents: DataFrame) -> DataFrame:
    """Pack the columns other than ``text`` into a struct so that marking cannot overwrite them."""
    return documents.select(
        "text", struct("*").withField("text", lit("")).alias("others")
    )


def _unpack_other_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    others = col("others")
    return df.select(
        *(name if name == "text" else others[name].alias(name) for name in columns)
    )


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    lowercased = translate(
        sanitize_text("text"), string.ascii_uppercase, string.ascii_lowercase
    )
    words = regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)
    items = benchmark.select(col("item_id").cast("string"), words.alias("words"))
    width = least(size("words"), lit(window_words))
    starts = sequence(lit(1), size("words") - width + 1)
    windows = transform(
        starts, lambda start: array_join(F.slice("words", start, width), " ")
    )
    return items.filter(size("words") > 0).select(
        "item_id",
        width.alias("width"),
        explode(array_distinct(windows)).alias("window"),
    )


def _collect_windows(windows: DataFrame) -> _WindowSet:
    unique_windows = windows.groupBy("window", "width").agg(
        collect_set("item_id").alias("item_ids")
    )
    hashed = unique_windows.withColumn(
        "hash", text_column(_hash_whole_windows, "long", "window")
    )
    table = hashed.toArrow().sort_by("hash")
    return _WindowSet(
        hashes=SortedHashes(table["hash"].to_numpy()),
        texts=table["window"].combine_chunks(),
        item_ids=table["item_ids"].combine_chunks(),
        widths=table["width"].unique().to_pylist(),
    )


def _hash_whole_windows(windows: pa.Array) -> pa.Array:
    words = Texts.of(windows).runs(_WORD_BYTES)
    hashes = np.zeros(len(windows), np.uint64)
    for width in np.unique(words.counts):
        has_width = words.counts == width
        hashes[has_width] = window_hashes(words.hashes, width)[
            words.bounds[:-1][has_width]
        ]
    return pa.array(hashes.view(np.int64))


def _accumulate_matches(window_set: Broadcast[_WindowSet], matches_col: str) -> Column:
    def scan(strings: pa.Array, previous_matches: pa.StructArray) -> pa.Array:
        return _scan(window_set.value, strings, previous_matches)

    return text_column(scan, _MATCHES_SCHEMA, "text", matches_col)


def _scan(
    windows: _WindowSet, strings: pa.Array, previous_matches: pa.StructArray
) -> pa.StructArray:
    """Scan the texts for one shard's windows and merge the hits with those of previous shards."""
    texts = Texts.of(pc.ascii_lower(strings))
    words = texts.runs(_WORD_BYTES)
    spans, item_ids = (
        pc.struct_field(previous_matches, name) for name in ("hit_spans", "item_ids")
    )
    text_offsets = texts.offsets[spans.value_parent_indices().to_numpy()]
    span_bounds = [
        text_offsets + bound.to_numpy() for bound in spans.flatten().flatten()
    ]
    is_hit = covered(len(words), *np.searchsorted(words.starts, span_bounds))
    pair_tables = [_text_item_pairs(np.arange(len(texts)), item_ids)]

    for width in windows.widths:
        starts, window_indices = _find_verified_hits(windows, words, width)
        is_hit |= covered(len(words), starts, starts + width)
        text_indices, window_indices = np.unique(
            np.stack([words.owners[starts], window_indices]), axis=1
        )
        pair_tables.append(
            _text_item_pairs(text_indices, windows.item_ids.take(window_indices))
        )

    unique_pairs = (
        pa.concat_tables(pair_tables)
        .group_by(["text", "item"], use_threads=False)
        .aggregate([])
    )
    unique_pairs = unique_pairs.sort_by("text")
    item_offsets = np.searchsorted(
        unique_pairs["text"].to_numpy(), np.arange(len(texts) + 1)
    )
    return struct_array(
        n_words=words.counts,
        n_hit=words.count_by_text(is_hit),
        hit_spans=_hit_byte_spans(texts, words, is_hit),
        item_ids=list_array(unique_pairs["item"].combine_chunks(), item_offsets),
    )


def _find_verified_hits(
    windows: _WindowSet, words: Spans, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index of each exact match, and its index in ``windows``."""
    starts = words.window_starts(width)
    hit_indices, window_indices = windows.hashes.find(
        window_hashes(words.hashes, width)[starts]
    )
    hashes = windows.hashes.hashes
    n_candidates = (
        np.searchsorted(hashes, hashes[window_indices], "right") - window_indices
    )
    starts = np.repeat(starts[hit_indices], n_candidates)
    window_indices = expand_ranges(window_indices, n_candidates)

    widths = np.full(len(starts), width)
    word_indices, inverse = np.unique(
        expand_ranges(starts, widths), return_inverse=True
    )
    word_strings = span_strings(
        words.data, words.starts[word_indices], words.ends[word_indices]
    ).take(inverse)
    passages = pc.binary_join(list_array(word_strings, lengths_to_offsets(widths)), " ")
    is_match = pc.equal(passages, windows.texts.take(window_indices)).to_numpy(
        zero_copy_only=False
    )
    return starts[is_match], window_indices[is_match]


def _text_item_pairs(text_indices: np.ndarray, item_ids: pa.ListArray) -> pa.Table:
    exploded_indices = text_indices[item_ids.value_parent_indices().to_numpy()]
    return pa.table({"text": exploded_indices, "item": item_ids.flatten()})


def _hit_byte_spans(texts: Texts, words: Spans, is_hit: np.ndarray) -> pa.ListArray:
    """Merge consecutive matched words into byte spans, returning one list per text."""
    is_contiguous = is_hit[1:] & is_hit[:-1] & (words.owners[1:] == words.owners[:-1])
    first_words = np.flatnonzero(is_hit & ~np.insert(is_contiguous, 0, False))
    last_words = np.flatnonzero(is_hit & ~np.append(is_contiguous, False))
    text_offsets = texts.offsets[words.owners[first_words]]
    spans = struct_array(
        start=words.starts[first_words] - text_offsets,
        end=words.ends[last_words] - text_offsets,
    )
    return list_array(spans, np.searchsorted(first_words, words.bounds))
