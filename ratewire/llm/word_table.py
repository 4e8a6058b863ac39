"""A bounded table that works out each distinct piece of text once per task."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any


class WordTable(dict):
    """``table[word]`` computes ``make(word)`` on first use and remembers it.

    Words longer than ``longest`` are computed each time and not kept, and ``trim`` empties
    a table of more than ``most`` words, so memory stays bounded on any corpus.
    """

    def __init__(self, make: Callable[[str], Any], most: int = 400_000, longest: int = 64):
        super().__init__()
        self.make, self.most, self.longest = make, most, longest

    def __missing__(self, word: str) -> Any:
        value = self.make(word)
        if len(word) <= self.longest:
            self[word] = value
        return value

    def trim(self) -> None:
        if len(self) > self.most:
            self.clear()
