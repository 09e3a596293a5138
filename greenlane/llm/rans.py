"""Static range asymmetric numeral system (rANS) coding with interleaved lanes.

See Duda, "Asymmetric numeral systems" (2013), and Giesen, "Interleaved entropy coders" (2014).
Symbol i is assigned to lane ``i % n_lanes``. The lanes advance in lockstep and share one stream
of 32-bit words, so each step takes only a few vectorised numpy operations.
"""

from __future__ import annotations

import zlib
from functools import cached_property

import numpy as np

from greenlane.llm.arrays import lengths_to_offsets

PRECISION = 21
TOTAL = 1 << PRECISION
SYMBOLS_PER_LANE = 512

# Between steps, each state is in the interval [_STATE_LOWER_BOUND, 2 ** 64).
_STATE_LOWER_BOUND = 1 << 32


class CorruptDataError(ValueError):
    """Raised when stored token data fails an integrity check."""


class FrequencyTable:
    """Symbol frequencies that sum to ``TOTAL``. Zero-frequency symbols cannot be encoded."""

    def __init__(self, frequencies: np.ndarray) -> None:
        if frequencies.sum() != TOTAL:
            raise CorruptDataError("the frequencies do not add up")
        self._frequencies = frequencies.astype(np.uint64)
        self._starts = lengths_to_offsets(frequencies.astype(np.int64)).astype(
            np.uint64
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Normalise counts to ``TOTAL``, giving every observed symbol a nonzero frequency."""
        is_observed = counts > 0
        remaining_slots = TOTAL - np.count_nonzero(is_observed)
        if remaining_slots < 0:
            raise ValueError(f"more than {TOTAL} different symbols")
        frequencies = (counts * (remaining_slots / max(counts.sum(), 1))).astype(
            np.int64
        ) + is_observed
        frequencies[counts.argmax()] += TOTAL - frequencies.sum()
        return cls(frequencies)

    @classmethod
    def from_bytes(cls, content: bytes) -> FrequencyTable:
        """Deserialise a table produced by ``to_bytes``."""
        return cls(np.frombuffer(content, "<u4"))

    def to_bytes(self) -> bytes:
        """Serialise the frequencies as little-endian unsigned 32-bit integers."""
        return self._frequencies.astype("<u4").tobytes()

    @cached_property
    def checksum(self) -> int:
        """The CRC-32 of the serialised table, used to identify it."""
        return zlib.crc32(self.to_bytes())

    @cached_property
    def _symbol_of_slot(self) -> np.ndarray:
        alphabet_size = len(self._frequencies)
        symbols = np.arange(alphabet_size, dtype=np.min_scalar_type(alphabet_size))
        return np.repeat(symbols, self._frequencies.astype(np.int64))

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode symbols into final lane states, which initialise decoding, and a word stream."""
        n_lanes = len(symbols) // SYMBOLS_PER_LANE + 1
        states = np.full(n_lanes, _STATE_LOWER_BOUND, "<u8")
        emitted_words = [np.empty(0, "<u4")]
        for start in reversed(range(0, len(symbols), n_lanes)):
            step_symbols = symbols[start : start + n_lanes].astype(np.intp)
            state = states[: len(step_symbols)]
            frequency = self._frequencies.take(step_symbols)
            if not frequency.all():
                raise ValueError("a symbol is missing from the frequency table")
            overflow_lanes = np.flatnonzero(state >> (64 - PRECISION) >= frequency)
            emitted_words.append(state[overflow_lanes].astype("<u4"))
            state[overflow_lanes] >>= 32
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << PRECISION) + remainder + self._starts.take(step_symbols)
            )
        return states, np.concatenate(emitted_words[::-1])

    def decode(
        self, states: np.ndarray, words: np.ndarray, n_symbols: int
    ) -> np.ndarray:
        """Decode ``n_symbols`` symbols from the states and words returned by ``encode``."""
        states = states.copy()
        symbols = np.empty(n_symbols, "<u4")
        cursor = 0
        for start in range(0, n_symbols, len(states)):
            state = states[: n_symbols - start]
            slot = state & (TOTAL - 1)
            step_symbols = self._symbol_of_slot.take(slot.view(np.int64)).astype(
                np.intp
            )
            symbols[start : start + len(step_symbols)] = step_symbols
            state >>= PRECISION
            state *= self._frequencies.take(step_symbols)
            state += slot - self._starts.take(step_symbols)
            refill_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            if cursor + len(refill_lanes) > len(words):
                raise CorruptDataError("the stream ends early")
            state[refill_lanes] = (state[refill_lanes] << 32) | words[
                cursor : cursor + len(refill_lanes)
            ]
            cursor += len(refill_lanes)
        if cursor != len(words) or (states != _STATE_LOWER_BOUND).any():
            raise CorruptDataError("the lanes do not return to their first state")
        return symbols
