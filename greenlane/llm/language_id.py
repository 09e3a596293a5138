"""Span-level language identification.

Each word's script determines its candidate languages, which are scored on character n-grams.
Viterbi decoding then picks the best sequence of languages, with a penalty for each switch.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from greenlane.errors import SourceError
from greenlane.llm.arrays import list_array, lengths_to_offsets, struct_array
from greenlane.llm.model_files import load_parameters, save_parameters
from greenlane.llm.scripts import SCRIPTS, Words
from greenlane.llm.texts import (
    SLICE_BYTES,
    map_batches,
    iter_slices,
    text_column,
    sanitize_text,
)
from greenlane.llm.viterbi import viterbi_decode
from greenlane.sources.scratch import materialise

UNDETERMINED = "und"

ORDERS = 4
SLOT_BITS = 16
SMOOTHING = 0.5

# Limits the model size, which is 2 ** SLOT_BITS scores per language.
MAX_LANGUAGES = 256

# A language is a candidate for any script that accounts for at least this share of its letters.
MIN_SCRIPT_SHARE = 0.02

# In nats. Word evidence is capped below the switch penalty, so an isolated name or loanword does
# not start a new span.
MAX_WORD_EVIDENCE = 4.0
SWITCH_PENALTY = 10.0

_SLOTS = 1 << SLOT_BITS
_MULTIPLIER = np.uint32(0x9E3779B1)
_RESULT = "lang string, score double, spans array<struct<start: long, end: long, lang: string>>"


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained identifier. Both matrices have one column per language, most common first."""

    languages: tuple[str, ...]
    slot_scores: np.ndarray
    written_in: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageIdentifier:
        """Load an identifier written by ``save``."""
        languages, *tables = load_parameters(
            spark, path, "languages", "slot_scores", "written_in"
        )
        return cls(tuple(languages.tolist()), *tables)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the identifier to a new directory."""
        save_parameters(spark, path, **vars(self))

    def identify(
        self, text: Column | str, switch_penalty: float = SWITCH_PENALTY
    ) -> Column:
        """Return a struct column with the text's dominant ``lang``, its ``score`` and ``spans``.

        The dominant language is the one whose spans contain the most letters, with ties going to
        the more common language. The score is its share of the letters. Spans are half-open code
        point ranges; those in a script with no candidate language are ``und`` and count towards no
        language. The result is ``und`` with score 0 if the text is null or has no letters, or if
        the model has no languages.
        """
        model = SparkSession.active().sparkContext.broadcast(self)

        def identify_batch(strings: pa.Array) -> pa.Array:
            return model.value.label(strings, switch_penalty)

        slice_bytes = 8 * SLICE_BYTES // max(len(self.languages), 8)
        return text_column(identify_batch, _RESULT, text, slice_bytes=slice_bytes)

    def label(self, strings: pa.Array, switch_penalty: float) -> pa.StructArray:
        """Identify the languages in an Arrow array of non-null texts. See ``identify``."""
        words = Words.of(strings)
        first_idx, last_idx, labels = viterbi_decode(
            self._word_scores(words), words.bounds, switch_penalty
        )
        names = pa.array([*self.languages, UNDETERMINED])
        spans = struct_array(
            start=words.starts[first_idx],
            end=words.starts[last_idx] + words.lengths[last_idx],
            lang=names.take(labels),
        )

        n_letters = np.zeros((len(strings), len(names)))
        offsets = lengths_to_offsets(words.lengths)
        text_idx = np.searchsorted(words.bounds, first_idx, "right") - 1
        np.add.at(
            n_letters, (text_idx, labels), offsets[last_idx + 1] - offsets[first_idx]
        )
        totals = n_letters.sum(axis=1)
        n_letters[:, -1] = 0
        return struct_array(
            lang=names.take(
                np.where(totals > 0, n_letters.argmax(axis=1), len(self.languages))
            ),
            score=n_letters.max(axis=1) / np.maximum(totals, 1),
            spans=list_array(spans, np.searchsorted(first_idx, words.bounds)),
        )

    def _word_scores(self, words: Words) -> np.ndarray:
        """Return a word-by-language score matrix, with a final column for ``und``."""
        evidence = np.zeros((len(words.spelling), len(self.languages)), np.float32)
        for slots in _ngram_slots(words):
            evidence += self.slot_scores.take(slots, axis=0)
        by_word = (
            np.add.reduceat(evidence, lengths_to_offsets(words.lengths + 1)[:-1])
            / ORDERS
        )

        candidates = self.written_in.T.take(words.scripts, axis=1)
        by_language = np.where(candidates, np.ascontiguousarray(by_word.T), -np.inf)
        best = by_language.max(axis=0, initial=np.finfo(np.float32).min)
        scores = np.where(
            candidates, np.maximum(by_language - best, -MAX_WORD_EVIDENCE), -np.inf
        )
        undetermined_scores = np.where(
            candidates.any(axis=0), np.float32(-np.inf), np.float32(0)
        )
        return np.vstack([scores, undetermined_scores]).T


def train_language_identifier(documents: DataFrame) -> LanguageIdentifier:
    """Train an identifier on the n-gram and script counts of each ``text`` with non-null ``lang``.

    Rows are not deduplicated, and no other columns are read. Languages whose texts have no letters
    are skipped. More than ``MAX_LANGUAGES`` languages raises ``SourceError``, since it suggests
    that the wrong column was used.
    """
    labelled = documents.filter(col("lang").isNotNull())
    labelled = labelled.select(
        col("lang").cast("string"), sanitize_text("text").alias("text")
    )
    partial = map_batches(
        labelled, _count_features, "lang string, feature long, count long"
    )
    totals = materialise(
        partial.groupBy("lang", "feature").agg(F.sum("count").alias("count"))
    )

    sizes = totals.groupBy("lang").agg(F.sum("count").alias("size"))
    ranked = sizes.orderBy(desc("size"), "lang").take(MAX_LANGUAGES + 1)
    if len(ranked) > MAX_LANGUAGES:
        raise SourceError(f"lang has more than {MAX_LANGUAGES} different values")
    languages = tuple(row.lang for row in ranked)

    table = totals.toArrow()
    lang_idx = pc.index_in(
        table["lang"], pa.array(languages, table["lang"].type)
    ).to_numpy()
    counts = np.zeros((_SLOTS + len(SCRIPTS), len(languages)), np.float32)
    counts[table["feature"].to_numpy(), lang_idx] = table["count"].to_numpy()
    ngrams = counts[:_SLOTS] + SMOOTHING
    letters = counts[_SLOTS:]
    return LanguageIdentifier(
        languages=languages,
        slot_scores=np.log(ngrams / ngrams.sum(axis=0, dtype=np.float64)).astype(
            np.float32
        ),
        written_in=letters >= MIN_SCRIPT_SHARE * letters.sum(axis=0),
    )


def _ngram_slots(words: Words) -> Iterator[np.ndarray]:
    """For each order, yield the hash slot of the n-gram ending at each character position.

    N-grams that extend past the start of their word are zero-padded.
    """
    chars = words.spelling
    prefix_hashes = np.zeros(len(chars), np.uint32)
    for order in range(1, ORDERS + 1):
        hashes = (prefix_hashes + chars + np.uint32(order << 24)) * _MULTIPLIER
        yield hashes >> (32 - SLOT_BITS)
        prefix_hashes[1:] = (hashes[:-1] ^ (hashes[:-1] >> 15)) * (chars[:-1] > 0)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count features per language. N-gram slots are indexed first, then letters per script."""
    totals = defaultdict(lambda: np.zeros(_SLOTS + len(SCRIPTS), np.int64))
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = totals[language.as_py()]
            for rows in iter_slices(texts):
                words = Words.of(texts[rows])
                np.add.at(counts[_SLOTS:], words.scripts, words.lengths)
                for slots in _ngram_slots(words):
                    counts[:_SLOTS] += np.bincount(slots, minlength=_SLOTS)
    for language, counts in totals.items():
        ids = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(ids)),
                "feature": ids,
                "count": counts[ids],
            }
        )
