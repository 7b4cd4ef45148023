"""Hash every word of many texts at once with numpy."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

PREFIX_BYTES = 4

# A value per byte (0 separates words; A-Z count as a-z), a factor per place, a final multiplier.
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_VALUES = np.arange(1, 257, dtype=np.uint64) * _SPREAD
_VALUES[65:91] = _VALUES[97:123]
_VALUES[list(b" \t\n\v\f\r\0.,;:!?\"()[]")] = 0
_POWERS = np.random.default_rng(7).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


class HashedWords(NamedTuple):
    """The words of several texts in order: 64-bit hashes of the words and of their first
    bytes, and the position of each text's first word, closed by the number of all words."""

    words: np.ndarray
    prefixes: np.ndarray
    first: np.ndarray


def hash_words(texts: Sequence[bytes]) -> HashedWords:
    """Words are runs of anything but white space and ``.,;:!?"()[]``, in any case."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    values = _VALUES[data]
    letters = np.flatnonzero(values)
    starts = np.flatnonzero(np.diff(letters, prepend=-2) > 1)
    place = np.arange(len(letters)) - np.repeat(starts, np.diff(starts, append=len(letters)))
    values = values[letters] * _POWERS[np.minimum(place, len(_POWERS) - 1)]
    ends = np.cumsum([len(text) + 1 for text in texts])
    first = np.concatenate([[0], np.searchsorted(letters[starts], ends)]).astype(np.int64)
    if not len(starts):
        return HashedWords(np.zeros(0, np.uint64), np.zeros(0, np.uint64), first)
    whole = np.add.reduceat(values, starts)
    values[place >= PREFIX_BYTES] = 0
    return HashedWords(whole * _SPREAD, (np.add.reduceat(values, starts) + np.uint64(1)) * _SPREAD, first)
