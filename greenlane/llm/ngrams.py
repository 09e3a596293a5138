"""Character and word n-grams, represented as strings in Spark and as hashes inside tasks.

In both modes, a text is normalised to its words, each followed by one space. It is left-padded with
tabs and terminated by a newline. Neither can occur in a word, so an n-gram is simply a substring.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from enum import Enum
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import instr, left, lit, regexp_replace, substr

from greenlane.llm.arrays import factorize_hashes, mix64, span_hashes, span_strings
from greenlane.llm.texts import Spans, Texts, string_hashes

START, END = "\t", "\n"

# Maximum windows per batch. Longer texts are split across batches to bound task memory.
RUNS_AT_A_TIME = 1_200_000

# Windows are hashed in chunks small enough for the intermediate arrays to stay in the CPU cache.
_RUNS_PER_STEP = 32_768


class Unit(Enum):
    """The type of symbol a model predicts. The value is the assumed vocabulary size."""

    CHARACTER = 0x110000
    WORD = 1 << 24

    def without_first(self, gram: Column) -> Column:
        """Drop the first symbol to get the backoff n-gram."""
        suffix_start = instr(gram, " ") + 1 if self is Unit.WORD else lit(2)
        return substr(gram, suffix_start)

    def without_last(self, gram: Column) -> Column:
        """Drop the last symbol to get the context it is predicted from."""
        if self is Unit.WORD:
            return regexp_replace(gram, r"(?<![^ ])[^ ]++ \z", "")
        return left(gram, F.length(gram) - 1)

    def symbols(self, strings: pa.Array, padding: int) -> Spans:
        """Tokenize each text, adding ``padding`` start symbols and one end symbol."""
        normalised = pc.binary_join(
            pc.ascii_split_whitespace(pc.ascii_trim_whitespace(strings)), " "
        )
        normalised = pc.if_else(
            pc.equal(normalised, ""),
            "",
            pc.binary_join_element_wise(normalised, "", " "),
        )
        if self is Unit.WORD:
            texts = Texts.of(normalised, f"{START} " * padding, f"{END} ")
            offsets = np.insert(np.flatnonzero(texts.data == ord(" ")) + 1, 0, 0)
        else:
            texts = Texts.of(normalised, START * padding, END)
            offsets = np.append(
                np.flatnonzero(texts.data & 0xC0 != 0x80), len(texts.data)
            )
        return texts.spans(offsets[:-1], offsets[1:])


@dataclass(frozen=True)
class Windows:
    """Sliding windows of ``order`` symbols, grouped into distinct n-grams per language.

    ``firsts`` holds the index of each window's first symbol. Grouping is computed lazily.
    """

    order: int
    symbols: Spans
    language_keys: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(
        cls, strings: pa.Array, languages: pa.Array, unit: Unit, order: int
    ) -> Iterator[Windows]:
        """Yield all windows in batches. Texts and languages must be non-null."""
        symbols = unit.symbols(strings, order)
        language_keys = _language_keys(languages)
        for firsts in _split_into_batches(symbols.window_starts(order), RUNS_AT_A_TIME):
            yield cls(order, symbols, language_keys, firsts)

    def only(self, runs: np.ndarray) -> Windows:
        """Select the windows at the given indices."""
        return replace(self, firsts=self.firsts[runs])

    def run_keys(self) -> np.ndarray:
        """Return the hash key of each window, as defined by ``gram_keys``."""
        return self._hash(self.firsts, self.order)

    @property
    def grams(self) -> np.ndarray:
        """The index of each window's distinct n-gram."""
        return self._grouped[0]

    @property
    def keys(self) -> np.ndarray:
        """The hash key of each distinct n-gram, as defined by ``gram_keys``."""
        return self._grouped[1]

    @property
    def examples(self) -> np.ndarray:
        """The start index of one occurrence of each distinct n-gram."""
        return self._grouped[2]

    @cached_property
    def owners(self) -> np.ndarray:
        """The text index of each window."""
        return self.symbols.owners[self.firsts]

    def predicts(self) -> np.ndarray:
        """Return a mask that excludes each text's first window, which contains only padding."""
        return self.firsts != self.symbols.bounds[self.owners]

    def example_owners(self) -> np.ndarray:
        """Return the index of one text containing each distinct n-gram."""
        return self.symbols.owners[self.examples]

    def strings(self) -> pa.Array:
        """Return the distinct n-grams as strings."""
        symbols = self.symbols
        last_indices = self.examples + self.order - 1
        return span_strings(
            symbols.data, symbols.starts[self.examples], symbols.ends[last_indices]
        )

    def suffixes(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length, yield the distinct suffix keys and each n-gram's index into them."""
        suffix_indices = np.arange(len(self.keys))
        examples = self.examples
        yield self.keys, suffix_indices
        for length in range(self.order - 1, 0, -1):
            group_ids, keys, examples = self._group(examples + 1, length)
            suffix_indices = group_ids[suffix_indices]
            yield keys, suffix_indices

    @cached_property
    def _grouped(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self._group(self.firsts, self.order)

    def _group(
        self, firsts: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each window's group id, and each group's key and representative start index."""
        keys = self._hash(firsts, length)
        group_ids, examples = factorize_hashes(keys)
        return group_ids, keys[examples], firsts[examples]

    def _hash(self, firsts: np.ndarray, length: int) -> np.ndarray:
        symbols = self.symbols
        keys = [
            span_hashes(
                symbols.data, symbols.starts[chunk], symbols.ends[chunk + (length - 1)]
            )
            ^ self.language_keys[symbols.owners[chunk]]
            for chunk in _split_into_batches(firsts, _RUNS_PER_STEP)
        ]
        return np.concatenate(keys).view(np.int64)


def _split_into_batches(values: np.ndarray, size: int) -> list[np.ndarray]:
    return np.split(values, range(size, len(values), size))


def gram_keys(grams: pa.Array, languages: pa.Array) -> pa.Array:
    """Return the 64-bit lookup key of each (n-gram, language) pair."""
    return pa.array((string_hashes(grams) ^ _language_keys(languages)).view(np.int64))


def _language_keys(languages: pa.Array) -> np.ndarray:
    return mix64(string_hashes(languages))
