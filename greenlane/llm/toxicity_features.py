"""Dense features and term lexicon for the toxicity classifier."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    explode,
    lit,
    sqrt,
    try_divide,
    when,
)

from greenlane.llm.arrays import (
    SortedHashes,
    covered,
    expand_ranges,
    list_array,
    mix64,
    lengths_to_offsets,
    span_hashes,
)
from greenlane.llm.texts import Spans, Texts, byte_class, string_hashes, text_column

# Common English, Spanish, French and German insults. Labelled data can extend or override them.
SEED_INSULTS = """
    asshole bastard bitch cretin dumb dumbass idiot idiots imbecile jerk loser losers moron morons
    pathetic scum scumbag stupid worthless
    cabrón estúpida estúpido gilipollas idiota imbécil pendejo
    abruti connard connasse crétin imbécile salaud salope
    arschloch depp dummkopf mistkerl trottel vollidiot
""".split()

# Second-person pronouns in the same languages.
SECOND_PERSON = """
    u ur you your yours yourself yourselves
    contigo tú tus usted ustedes vosotros
    toi tu votre vous
    dein deine dich dir du euch
""".split()

# Leetspeak digits and symbols, and the letters they replace.
_DISGUISES = b"013457@$!*"
_DISGUISED_LETTERS = b"oieastasiu"

# Trees break ties between splits by feature order, so features not diluted by text length go first.
FEATURES = (
    "heaviest_term",
    "strong_terms",
    "likely_terms",
    "term_weight",
    "heaviest_word",
    "strong_term_density",
    "likely_term_density",
    "weak_term_density",
    "mean_term_weight",
    "second_person_rate",
    "weight_near_second_person",
    "capitals_rate",
    "exclamation_rate",
    "punctuation_rate",
    "disguise_rate",
    "stretched_letter_rate",
    "log_words",
)

WEAK, LIKELY, STRONG = 0.3, 0.55, 0.8
STEM_BYTES = (4, 6)
PROXIMITY_WINDOW_WORDS = 4

# Pseudo-count of toxic documents added for each seed term.
SEED_DOCUMENTS = 20

_LETTER = byte_class(rb"[a-z\x80-\xFF]")
_OBFUSCATION_CHAR = np.isin(np.arange(256), list(_DISGUISES))
_DEOBFUSCATION_TABLE = np.frombuffer(
    bytes.maketrans(_DISGUISES, _DISGUISED_LETTERS), np.uint8
)
_CAPITAL = byte_class(rb"[A-Z]")
_EXCLAMATION = byte_class(rb"[!?]")
_PUNCTUATION = byte_class(rb"[!-/:-@\[-`{-~]")
_WIDE_PUNCTUATION = (
    r"[\x{A0}-\x{BF}\x{2000}-\x{2BFF}\x{3000}-\x{303F}\x{1F000}-\x{1FAFF}]"
)
_SECOND_PERSON_HASHES = SortedHashes(
    np.sort(string_hashes(pa.array(SECOND_PERSON)).view(np.int64))
)


@dataclass(frozen=True)
class Lexicon:
    """Hashed words and stems with toxicity weights between 0 and 1.

    Row k of ``weights`` is fitted with fold k held out, and the last row is fitted on all folds.
    Using out-of-fold weights for training examples makes their features match those of unseen text.
    """

    terms: SortedHashes
    weights: np.ndarray

    def weigh(self, hashes: np.ndarray, fold_ids: np.ndarray) -> np.ndarray:
        """Look up each term's weight in the given row of ``weights``; 0 for unknown terms."""
        matched, term_indices = self.terms.find(hashes)
        weights = np.zeros(len(hashes), np.float32)
        weights[matched] = self.weights[fold_ids[matched], term_indices]
        return weights


def learn_lexicon(
    examples: DataFrame, num_folds: int, base_rate: float, max_terms: int
) -> Lexicon:
    """Fit a lexicon of the top-weighted terms on examples with ``text``, ``label`` and ``fold``."""
    terms = explode(text_column(_distinct_terms, "array<long>", "text")).alias("term")
    observed = examples.select(
        terms, "fold", col("label").alias("toxic"), lit(1).alias("all")
    )
    seed_terms = lit(string_hashes(pa.array(SEED_INSULTS)).view(np.int64).tolist())
    seeds = examples.sparkSession.range(1, numPartitions=1).select(
        explode(seed_terms), lit(-1), lit(SEED_DOCUMENTS), lit(SEED_DOCUMENTS)
    )

    def out_of_fold_weight(fold: int) -> Column:
        in_train = col("fold") != fold
        rate = _wilson_lower_bound(
            *(F.sum(when(in_train, col(n))) for n in ("toxic", "all"))
        )
        lift = try_divide(rate - base_rate, lit(1 - base_rate))
        return when(lift >= WEAK, lift).otherwise(0).cast("float")

    fold_weights = array(*map(out_of_fold_weight, range(num_folds + 1))).alias(
        "weights"
    )
    weighted = (
        observed.union(seeds)
        .groupBy("term")
        .agg(fold_weights)
        .filter(array_max("weights") > 0)
    )
    top_terms = weighted.orderBy(array_max("weights").desc(), "term").limit(max_terms)
    table = top_terms.toArrow().sort_by("term")
    weights = pc.list_flatten(table["weights"]).to_numpy().reshape(-1, num_folds + 1)
    return Lexicon(SortedHashes(table["term"].to_numpy()), weights.T)


def compute_dense_features(
    strings: pa.Array, lexicon: Lexicon, fold_ids: np.ndarray
) -> np.ndarray:
    """Return a row of ``FEATURES`` per text, using the lexicon weights selected by ``fold_ids``."""
    original = Texts.of(strings)
    normalized, obfuscation_counts = _deobfuscate(strings)
    words = normalized.runs(_LETTER)
    word_count = np.maximum(words.counts, 1)
    byte_count = np.diff(original.offsets)

    weights_by_form = [
        lexicon.weigh(hashes, fold_ids[words.owners]) for hashes in _term_hashes(words)
    ]
    weights = np.max(weights_by_form, axis=0)
    strong_terms, likely_terms = (
        words.count_by_text(weights >= threshold) for threshold in (STRONG, LIKELY)
    )
    pronouns, _ = _SECOND_PERSON_HASHES.find(words.hashes)

    def sum_by_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners, values, len(normalized))

    def max_by_text(values: np.ndarray) -> np.ndarray:
        result = np.zeros(len(normalized), np.float32)
        np.maximum.at(result, words.owners, values)
        return result

    features = {
        "heaviest_term": max_by_text(weights),
        "strong_terms": strong_terms,
        "likely_terms": likely_terms,
        "term_weight": sum_by_text(weights),
        "heaviest_word": max_by_text(weights_by_form[0]),
        "strong_term_density": strong_terms / word_count,
        "likely_term_density": likely_terms / word_count,
        "weak_term_density": words.count_by_text(weights > 0) / word_count,
        "mean_term_weight": sum_by_text(weights) / word_count,
        "second_person_rate": words.count_by_text(pronouns) / word_count,
        "weight_near_second_person": sum_by_text(
            weights * _proximity_mask(words, pronouns)
        ),
        "capitals_rate": original.count_bytes(_CAPITAL) / byte_count,
        "exclamation_rate": original.count_bytes(_EXCLAMATION) / byte_count,
        "punctuation_rate": original.count_bytes(_PUNCTUATION) / byte_count,
        "disguise_rate": obfuscation_counts / word_count,
        "stretched_letter_rate": _count_repeated_letters(normalized) / word_count,
        "log_words": np.log1p(words.counts),
    }
    return np.column_stack([features[name] for name in FEATURES])


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval with z = 2."""
    return (successes + 2 - 2 * sqrt(successes * (trials - successes) / trials + 1)) / (
        trials + 4
    )


def _deobfuscate(strings: pa.Array) -> tuple[Texts, np.ndarray]:
    """Lowercase texts, decode in-word leetspeak ("id10t") and count the decoded runs per text."""
    texts = Texts.of(
        pc.replace_substring_regex(pc.utf8_lower(strings), _WIDE_PUNCTUATION, " ")
    )
    runs = texts.runs(_OBFUSCATION_CHAR)
    lengths = runs.ends - runs.starts
    in_word = (
        _LETTER[texts.data[runs.starts - 1]]
        & _LETTER[texts.data[runs.ends]]
        & (lengths <= 2)
    )
    data = texts.data.copy()
    obfuscated = expand_ranges(runs.starts[in_word], lengths[in_word])
    data[obfuscated] = _DEOBFUSCATION_TABLE[data[obfuscated]]
    return Texts(data, texts.offsets), runs.count_by_text(in_word)


def _term_hashes(words: Spans) -> list[np.ndarray]:
    """Return the full-word hashes, followed by the stem hashes for each of ``STEM_BYTES``."""
    ends = (np.minimum(words.ends, words.starts + size) for size in STEM_BYTES)
    return [
        words.hashes,
        *(mix64(span_hashes(words.data, words.starts, end)) for end in ends),
    ]


def _distinct_terms(strings: pa.Array) -> pa.Array:
    words = _deobfuscate(strings)[0].runs(_LETTER)
    terms = np.column_stack(_term_hashes(words)).view(np.int64)
    by_text = [
        np.unique(text_terms) for text_terms in np.split(terms, words.bounds[1:-1])
    ]
    return list_array(
        np.concatenate(by_text), lengths_to_offsets(np.array([len(t) for t in by_text]))
    )


def _proximity_mask(words: Spans, positions: np.ndarray) -> np.ndarray:
    """Flag words within ``PROXIMITY_WINDOW_WORDS`` of any given position in the same text."""
    text_indices = words.owners[positions]
    starts = np.maximum(positions - PROXIMITY_WINDOW_WORDS, words.bounds[text_indices])
    ends = np.minimum(
        positions + PROXIMITY_WINDOW_WORDS + 1, words.bounds[text_indices + 1]
    )
    return covered(len(words), starts, ends)


def _count_repeated_letters(texts: Texts) -> np.ndarray:
    """Count occurrences of three identical consecutive letters in each text."""
    data = texts.data
    triples = np.flatnonzero((data[:-2] == data[1:-1]) & (data[:-2] == data[2:]))
    return np.diff(np.searchsorted(triples[_LETTER[data[triples]]], texts.offsets))
