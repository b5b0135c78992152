"""Vectorized tokenization and character classification for batches of texts.

A token is a run of letters and digits, or any other single non-whitespace character.
Characters are classified with ``str`` methods, consistent with regex character classes.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

from corpusfreq.llm.arrays import sizes_to_offsets, pack

SPACE, BLANK, ALNUM, NO_LETTER, DECIMAL, LOWER, CAPITAL, STOP = (
    1 << bit for bit in range(8)
)

_TEXT_SEPARATOR = "\n\n"


class Characters:
    """Character classes and token spans for a batch of texts.

    ``joined`` concatenates ``texts``, with their start positions in ``offsets``. ``kinds`` is the
    class bitmask of each character. Tokens span ``starts`` to ``ends``, and ``holds`` is the
    bitwise OR of the character bitmasks in each token.
    """

    def __init__(self, texts: list[str]) -> None:
        self.joined = _TEXT_SEPARATOR.join(["", *texts, ""])
        self.offsets = sizes_to_offsets(
            [len(text) + len(_TEXT_SEPARATOR) for text in texts]
        ) + len(_TEXT_SEPARATOR)
        code_points = np.frombuffer(self.joined.encode("utf-32-le"), "<u4").astype(
            np.intp
        )
        lookup = np.zeros(code_points.max() + 1, np.uint8)
        lookup[code_points] = 1
        unique_code_points = np.flatnonzero(lookup)
        lookup[unique_code_points] = [
            _classify_char(chr(cp)) for cp in unique_code_points.tolist()
        ]
        self.kinds = lookup[code_points]

        is_non_space = self.kinds & SPACE == 0
        is_boundary = self.kinds[:-1] & self.kinds[1:] & ALNUM == 0
        self.starts = np.flatnonzero(is_boundary & is_non_space[1:]) + 1
        self.ends = np.flatnonzero(is_boundary & is_non_space[:-1]) + 1
        self.holds = np.bitwise_or.reduceat(self.kinds * is_non_space, self.starts)

    def strings(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract substrings of ``joined``. The spans must be sorted and must not overlap."""
        data = np.frombuffer(self.joined.encode(), np.uint8)
        offsets = np.append(0, np.column_stack([starts, ends]))
        if len(data) > len(self.joined):
            offsets = np.flatnonzero(data & 0xC0 != 0x80)[offsets]
        return (
            pack(data, offsets).take(2 * np.arange(len(starts)) + 1).view(pa.string())
        )


@lru_cache(1 << 14)
def _classify_char(char: str) -> int:
    return (
        SPACE * char.isspace()
        | BLANK * (char == " ")
        | ALNUM * char.isalnum()
        | NO_LETTER * (not char.isalpha())
        | DECIMAL * char.isdecimal()
        | LOWER * char.islower()
        | CAPITAL * char.istitle()
        | STOP * (char in ".,;:!?")
    )
