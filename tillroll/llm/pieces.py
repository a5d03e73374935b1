"""A memory for encoded pieces of text.

Natural text repeats its words, so tokenizers that never join two words can
encode each word once and look it up from then on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import Any

#: Pieces remembered by each Python worker.
CAPACITY = 500_000
#: Longer pieces are forgotten after their batch, which bounds the memory's size in bytes.
LONGEST = 64


class PieceMemory:
    """``compute`` gives the values of pieces that aren't remembered."""

    def __init__(self, compute: Callable[[list[str]], Iterable[Any]], capacity: int = CAPACITY):
        self.compute, self.capacity = compute, capacity
        self.values: dict[str, Any] = {}
        self.long: list[str] = []

    def recall(self, texts: Iterable[Sequence[str]]) -> dict[str, Any]:
        """A dictionary that holds the value of every piece of ``texts``."""
        for piece in self.long:
            del self.values[piece]
        if len(self.values) > self.capacity:
            self.values.clear()
        new = list(set().union(*texts).difference(self.values))
        self.values.update(zip(new, self.compute(new), strict=True))
        self.long = [piece for piece in new if len(piece) > LONGEST]
        return self.values
