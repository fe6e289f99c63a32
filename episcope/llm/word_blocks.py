"""Blocks of texts whose words are numbers into a list of the block's different words."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from itertools import count

import numpy as np
import zstandard


class WordBlock:
    """Numbers words in the order in which they first occur; equal words have one number."""

    def __init__(self) -> None:
        self.number: dict[bytes, int] = defaultdict(count().__next__)
        self.texts: list[np.ndarray] = []
        self.size = 0

    def add(self, words: list[bytes]) -> None:
        """Appends one text."""
        self.texts.append(np.fromiter(map(self.number.__getitem__, words), np.uint32, len(words)))
        self.size += len(words)

    @property
    def words(self) -> list[bytes]:
        """The different words, by number."""
        return list(self.number)


def packed(numbers: Iterable[np.ndarray]) -> bytes:
    """Arrays of 32-bit numbers, compressed: first all lowest bytes, then all second ones, which are mostly alike."""
    return zstandard.compress(b"".join(np.ascontiguousarray(a, "<u4").view(np.uint8).reshape(-1, 4).T.tobytes() for a in numbers), 1)


def unpacked(data: bytes, arrays: int = 1) -> np.ndarray:
    """The inverse of `packed`, for so many arrays of one length: one row each."""
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(arrays, 4, -1)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<u4")[:, :, 0]


def packed_words(words: list[bytes]) -> bytes:
    """Words, none of which holds a line break, compressed."""
    return zstandard.compress(b"\n".join(words), 1)


def unpacked_words(data: bytes) -> list[bytes]:
    """The inverse of `packed_words`; no words come back as one empty one."""
    return zstandard.decompress(data).split(b"\n")
