"""Content-defined chunking of texts, and merging of per-chunk token ids.

A cut point depends only on the bytes just before it, so a passage is chunked the same way in every
document that contains it. A cut may fall inside a word, producing incorrect ids on both sides. They
are repaired by re-encoding a window around the cut, which grows until its ends match the chunks.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from greenlane.llm.arrays import GOLDEN_RATIO_64, mix64
from greenlane.llm.texts import Texts
from greenlane.llm.vocabulary import Vocabulary

HASH_WINDOW = 32
MEAN_CUT_DISTANCE = 512
MIN_CHUNK_BYTES = 128
INITIAL_WINDOW_RADIUS = 12

_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_RATIO_64).astype(
    np.uint32
)


@dataclass(frozen=True)
class ChunkedText:
    """UTF-8 content and its cut points. Chunk i spans ``cuts[i]`` to ``cuts[i + 1]``."""

    content: bytes
    cuts: list[int]

    def chunks(self) -> list[bytes]:
        """Return the chunks in order. An empty text has one empty chunk."""
        return [self.content[start:end] for start, end in itertools.pairwise(self.cuts)]


class _BoundaryWindow(NamedTuple):
    """Text that begins with the ``tail`` of one chunk and ends with the ``head`` of a later one."""

    right_chunk: int
    tail: bytes
    whole: bytes
    head: bytes
    opens_text: bool
    closes_text: bool


def chunk_digest(chunk: bytes) -> bytes:
    """Return the 128-bit BLAKE2b digest that identifies the chunk."""
    return hashlib.blake2b(chunk, digest_size=16).digest()


def split_into_chunks(strings: pa.Array) -> list[ChunkedText]:
    """Split texts at character boundaries where the rolling Gear hash is below a threshold.

    Candidates closer than ``MIN_CHUNK_BYTES`` to the previous candidate or text start are skipped.
    """
    texts = Texts.of(strings, after="")
    rolling_hashes = _GEAR_TABLE.take(texts.data)
    for step in range(HASH_WINDOW.bit_length() - 1):
        width = 1 << step
        rolling_hashes[width:] += rolling_hashes[:-width] << width

    candidates = np.flatnonzero(rolling_hashes < (1 << 32) // MEAN_CUT_DISTANCE)
    relative_offsets = (
        candidates
        - texts.offsets[np.searchsorted(texts.offsets, candidates, "right") - 1]
    )
    is_valid = (relative_offsets >= HASH_WINDOW) & (
        texts.data[candidates] & 0xC0 != 0x80
    )
    candidates = candidates[is_valid]
    relative_offsets = relative_offsets[is_valid]
    is_cut = (
        np.minimum(np.diff(candidates, prepend=0), relative_offsets) >= MIN_CHUNK_BYTES
    )

    cuts = relative_offsets[is_cut].tolist()
    bounds = itertools.pairwise(
        np.searchsorted(candidates[is_cut], texts.offsets).tolist()
    )
    contents = strings.cast(pa.binary()).to_pylist()
    return [
        ChunkedText(content, [0, *cuts[start:end], len(content)])
        for content, (start, end) in zip(contents, bounds, strict=True)
    ]


def encode_pieces(
    vocabulary: Vocabulary, pieces: Iterable[bytes]
) -> dict[bytes, bytes]:
    """Map each distinct UTF-8 piece to its token ids, packed as the vocabulary's ``id_type``."""
    unique_pieces = list(dict.fromkeys(pieces))
    ids, offsets = vocabulary.encode(pa.array(unique_pieces, pa.binary()))
    packed = ids.tobytes()
    ranges = itertools.pairwise((offsets * ids.itemsize).tolist())
    return {
        piece: packed[start:end]
        for piece, (start, end) in zip(unique_pieces, ranges, strict=True)
    }


def repair_chunk_boundaries(
    vocabulary: Vocabulary,
    texts: Sequence[ChunkedText],
    chunk_ids: Sequence[list[bytes]],
) -> list[bytes]:
    """Merge per-chunk token ids into packed ids for each text, re-encoding around the cuts.

    Texts with a mismatch are retried with double the window radius. In the worst case, the window
    covers the entire text.
    """
    repaired: list[bytes | None] = [None] * len(texts)
    radius = INITIAL_WINDOW_RADIUS
    while pending := [row for row, ids in enumerate(repaired) if ids is None]:
        windows_by_row = {
            row: _build_boundary_windows(texts[row], radius) for row in pending
        }
        all_windows = itertools.chain.from_iterable(windows_by_row.values())
        pieces = (piece for w in all_windows for piece in (w.tail, w.whole, w.head))
        encoded = encode_pieces(vocabulary, pieces)
        for row, windows in windows_by_row.items():
            repaired[row] = _splice_window_ids(
                chunk_ids[row], windows, encoded, vocabulary.id_type.itemsize
            )
        radius *= 2
    return repaired


def _build_boundary_windows(text: ChunkedText, radius: int) -> list[_BoundaryWindow]:
    """Build a window of ``radius`` bytes on each side of every cut, extended outward to a space.

    Overlapping or adjacent windows are merged.
    """
    content, cuts = text.content, text.cuts
    ranges: list[tuple[int, int, int, int]] = []
    end = 0
    for last, cut in enumerate(cuts[1:-1], start=1):
        # Neither search rescans the same bytes, which avoids quadratic time on text without spaces.
        first, start = last, max(content.rfind(b" ", end, max(cut - radius, 0)), 0)
        if ranges and start <= end:
            first, _, start, _ = ranges.pop()
        if end < cut + radius:
            next_space = content.find(b" ", cut + radius)
            end = len(content) if next_space < 0 else next_space
        ranges.append((first, last, start, end))
    return [
        _BoundaryWindow(
            right_chunk=last,
            tail=content[start : cuts[first]],
            whole=content[start:end],
            head=content[cuts[last] : end],
            opens_text=start == 0,
            closes_text=end == len(content),
        )
        for first, last, start, end in ranges
    ]


def _splice_window_ids(
    chunk_ids: list[bytes],
    windows: list[_BoundaryWindow],
    encoded: Mapping[bytes, bytes],
    bytes_per_id: int,
) -> bytes | None:
    """Splice the windows' token ids into the chunks' ids, or return None on a mismatch.

    A window matches if it starts and ends on token boundaries of its chunks and its outermost
    tokens are the same with and without the cut, so the cut affects nothing outside the window.
    """
    parts, remaining = [], chunk_ids[0]
    for window in windows:
        tail = encoded[window.tail]
        whole = encoded[window.whole]
        head = encoded[window.head]
        right_ids = chunk_ids[window.right_chunk]
        start_matches = window.opens_text or (
            tail and whole[:bytes_per_id] == tail[:bytes_per_id]
        )
        end_matches = window.closes_text or (
            head and whole[-bytes_per_id:] == head[-bytes_per_id:]
        )
        if not (
            start_matches
            and end_matches
            and remaining.endswith(tail)
            and right_ids.startswith(head)
        ):
            return None
        parts += [remaining.removesuffix(tail), whole]
        remaining = right_ids.removeprefix(head)
    return b"".join([*parts, remaining])
