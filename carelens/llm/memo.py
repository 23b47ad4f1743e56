"""A bounded memory of results per word, shared by the tokenising operators.

Text repeats its words, so looking a word up is far cheaper than encoding it
again. What a full memory held is kept aside until it is full again, and what is
asked for meanwhile moves back. So words in use stay, the others go, and a
worker's memory is bounded whatever the text.

Spark's worker processes outlive a stage. Operators that need no such memory call
``forget_words`` when they start, so that an earlier stage's words don't take up theirs.
"""

from __future__ import annotations

import weakref
from collections.abc import Callable, Hashable

#: Longer keys are computed each time, so one huge word can't fill the memory.
LONGEST_KEY = 64

_memories: list[weakref.ref] = []


class Memo(dict):
    """A dict that computes missing values and keeps about the ``limit`` entries used last."""

    def __init__(self, compute: Callable[[Hashable], object], limit: int = 500_000):
        super().__init__()
        self.compute = compute
        self.limit = limit
        self._aside: dict = {}
        _memories.append(weakref.ref(self))

    def __missing__(self, key):
        value = self._aside.pop(key, None)
        if value is None:
            value = self.compute(key)
            if isinstance(key, (str, bytes)) and len(key) > LONGEST_KEY:
                return value
        if len(self) >= self.limit // 2:
            self._aside = dict(self)
            super().clear()
        self[key] = value
        return value

    def clear(self) -> None:
        super().clear()
        self._aside = {}


def forget_words() -> None:
    """Empty every memory of this process."""
    for memory in _memories:
        if (memo := memory()) is not None:
            memo.clear()
