"""Unicode script detection and word segmentation into runs of same-script letters."""

from __future__ import annotations

import functools
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from greenlane.llm.arrays import lengths_to_offsets
from greenlane.llm.texts import Texts

# Unicode blocks of the major scripts, as inclusive code point ranges.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x02FF), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xFF21, 0xFF5A)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3005, 0x3007), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}
SCRIPTS = ("no letter", "other", *SCRIPT_RANGES)


@functools.cache
def _script_of_code_point() -> np.ndarray:
    scripts = np.full(sys.maxunicode + 1, SCRIPTS.index("other"), np.int8)
    for name, ranges in SCRIPT_RANGES.items():
        for first, last in ranges:
            scripts[first : last + 1] = SCRIPTS.index(name)
    return scripts * np.char.isalpha(np.arange(len(scripts), dtype="<u4").view("<U1"))


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts. Text i contains words ``bounds[i]:bounds[i + 1]``.

    ``starts`` holds each word's code point offset within its text. ``spelling`` holds the
    lowercased code points of all words, with a zero terminator after each word.
    """

    bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    scripts: np.ndarray
    spelling: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> Words:
        """Split strings into words. The input must not contain nulls."""
        utf8_bytes = Texts.of(pc.utf8_lower(strings)).data.tobytes()
        code_points = np.frombuffer(utf8_bytes.decode().encode("utf-32-le"), "<u4")
        scripts = _script_of_code_point().take(code_points)
        boundaries = np.flatnonzero(np.diff(scripts, prepend=np.int8(0)))
        is_word = scripts[boundaries[:-1]] > 0
        starts = boundaries[:-1][is_word]
        lengths = np.diff(boundaries)[is_word]

        text_starts = lengths_to_offsets(pc.utf8_length(strings).to_numpy() + 1)
        bounds = np.searchsorted(starts, text_starts)
        return cls(
            bounds=bounds,
            starts=starts - np.repeat(text_starts[:-1], np.diff(bounds)),
            lengths=lengths,
            scripts=scripts[starts],
            spelling=np.insert(code_points[scripts > 0], np.cumsum(lengths), 0),
        )
