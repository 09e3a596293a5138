"""A ``tokenizers`` wrapper for encoding and decoding Arrow string arrays in Spark tasks."""

from __future__ import annotations

import itertools
import os
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from greenlane.errors import require_settings
from greenlane.llm.arrays import binary_array, list_array, lengths_to_offsets
from greenlane.llm.texts import Texts, byte_class

WORD_BPE_FILE = "word_bpe_49k.json"

# Size limit of each worker's word cache. The newer half is evicted when it is exceeded.
WORD_MEMORY_BYTES = 48 << 20

# Uncached words are concatenated for encoding, each followed by this single-token separator.
_SEPARATOR = "\x01"
_WORDS_PER_TEXT = 32
_WORDS_PER_CALL = 1_024

_TRAILING_PUNCTUATION = '!"#$%&)*,.:;?]'
_ASCII_LETTER = byte_class(rb"[A-Za-z]")

# A fast path is enabled only if it leaves the token ids of this text unchanged.
_PROBE_TEXT = " It's  a\tCafé,\n\n42\x0b(ok)\x0c'S\r\n" + " ".join(
    f"THE{m}{m}" for m in _TRAILING_PUNCTUATION
)


class Vocabulary:
    """A tokenizer wrapper that encodes without special tokens, truncation or padding.

    Output matches the library's. Instances are pickled for executors as the tokenizer's JSON. If
    whitespace only separates words, each distinct word is tokenized once and its ids are cached.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json

    @classmethod
    def load(
        cls, file_name: str = WORD_BPE_FILE, folder: str | None = None
    ) -> Vocabulary:
        """Load a tokenizer from ``folder`` (default: environment variable ``TOKENIZER_DIR``)."""
        folder = folder or os.environ.get("TOKENIZER_DIR")
        require_settings(TOKENIZER_DIR=folder)
        return cls(Path(folder, file_name).read_text(encoding="utf-8"))

    def __reduce__(self) -> tuple:
        return Vocabulary, (self._definition,)

    @cached_property
    def size(self) -> int:
        """The maximum token id plus one."""
        return max(self._tokenizer.get_vocab().values()) + 1

    @cached_property
    def id_type(self) -> np.dtype:
        """The token id dtype: little-endian uint16 if every id fits, otherwise uint32."""
        return np.dtype("<u2" if self.size <= 1 << 16 else "<u4")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets that delimit each text."""
        texts = texts.cast(pa.string())
        if self._divider_id is None:
            ids = self._encode_apart(texts)
        elif self._ignores_spelling:
            ids = _encode_by_word(
                texts,
                lambda words: _encode_by_word(
                    _normalize_words(words), self._ids_of_words
                ),
            )
        else:
            ids = _encode_by_word(texts, self._ids_of_words)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy().astype(np.int64)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of token ids to text, keeping special tokens."""
        if self._tokenizer.decoder is None:
            return pc.binary_join(list_array(self._tokens.take(ids), offsets), " ")
        sequences = (
            ids[start:end].tolist() for start, end in itertools.pairwise(offsets)
        )
        texts = [
            self._tokenizer.decode(seq, skip_special_tokens=False) for seq in sequences
        ]
        return pa.array(texts, pa.string())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable parallelism by default because each Spark task gets one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _tokens(self) -> pa.Array:
        return pa.array(map(self._tokenizer.id_to_token, range(self.size)), pa.string())

    @cached_property
    def _divider_id(self) -> int | None:
        """The separator's token id, or None if word-by-word encoding is unsupported."""
        probe = pa.array([_PROBE_TEXT])
        separator_ids = self._encode_apart(pa.array([_SEPARATOR])).flatten().to_pylist()
        can_encode_by_word = _encode_by_word(
            probe, self._encode_apart
        ) == self._encode_apart(probe)
        return (
            separator_ids[0] if can_encode_by_word and len(separator_ids) == 1 else None
        )

    @cached_property
    def _ignores_spelling(self) -> bool:
        """Whether ``_normalize_words`` preserves the ids of the probe words and added tokens."""
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        words = pa.array([*_PROBE_TEXT.split(), *added, *map(str.upper, added)])
        return self._encode_apart(_normalize_words(words)) == self._encode_apart(words)

    @cached_property
    def _memory(self) -> pa.RecordBatch:
        empty = pa.array([], pa.string())
        return pa.record_batch({"word": empty, "ids": self._encode_apart(empty)})

    def _encode_apart(self, texts: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = itertools.chain.from_iterable(encoding.ids for encoding in encodings)
        lengths = np.fromiter(map(len, encodings), np.int64)
        return list_array(np.fromiter(ids, self.id_type), lengths_to_offsets(lengths))

    def _ids_of_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, encoding and caching any cache misses."""
        cache = self._memory
        while cache.nbytes > WORD_MEMORY_BYTES:
            cache = cache.slice(0, cache.num_rows // 2)
        word_indices = pc.index_in(cache["word"], words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(word_indices >= 0)
        cache_rows = np.full(len(words), -1)
        cache_rows[word_indices[hits]] = hits

        misses = np.flatnonzero(cache_rows < 0)
        cache_rows[misses] = cache.num_rows + np.arange(len(misses))
        batch_starts = range(0, len(misses), _WORDS_PER_CALL)
        batches = (
            words.take(misses[start : start + _WORDS_PER_CALL])
            for start in batch_starts
        )
        new_entries = [
            pa.record_batch({"word": b, "ids": self._encode_together(b)})
            for b in batches
        ]
        self._memory = pa.concat_batches([cache, *new_entries])
        return self._memory["ids"].take(cache_rows)

    def _encode_together(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids, concatenating words to reduce per-text overhead."""
        delimited = pc.binary_join_element_wise(words, _SEPARATOR, " ")
        text_offsets = np.append(np.arange(0, len(words), _WORDS_PER_TEXT), len(words))
        texts = pc.binary_join(list_array(delimited, text_offsets), " ")
        ids = self._encode_apart(texts).flatten().to_numpy()
        separators = np.flatnonzero(ids == self._divider_id)
        if len(separators) != len(words):
            return self._encode_apart(words)
        return list_array(
            np.delete(ids, separators),
            lengths_to_offsets(np.diff(separators, prepend=-1) - 1),
        )


def _encode_by_word(
    texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Return each text's token ids, calling ``encode`` only on the distinct words."""
    words = pc.ascii_split_whitespace(texts)
    dict_encoded = words.flatten().dictionary_encode()
    ids_by_word = encode(dict_encoded.dictionary).take(dict_encoded.indices)
    return list_array(
        ids_by_word.flatten(), ids_by_word.offsets.to_numpy()[words.offsets.to_numpy()]
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    """Normalize words like "Word," to "word ," to reduce cardinality; leave others unchanged."""
    stems = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
    lowered = Texts.of(pc.ascii_lower(words), after=" ")
    stem_ends = lowered.offsets[:-1] + pc.binary_length(stems).to_numpy()
    can_normalize = pc.and_(
        pc.utf8_is_alpha(stems), _ASCII_LETTER[lowered.data[stem_ends - 1]]
    )
    spaced = np.insert(lowered.data, stem_ends, ord(" "))
    normalized = binary_array(spaced, lowered.offsets + np.arange(len(words) + 1)).view(
        pa.string()
    )
    return pc.if_else(can_normalize, pc.ascii_rtrim(normalized, " "), words)
