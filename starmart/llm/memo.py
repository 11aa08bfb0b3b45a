"""Results remembered inside one task."""

from __future__ import annotations

from collections.abc import Callable


class Remembered(dict):
    """A function's results by argument; all are forgotten when there are too many.

    Words repeat, so most lookups take one step of a dictionary.
    """

    def __init__(self, function: Callable, most: int):
        super().__init__()
        self.function, self.most = function, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        found = self[key] = self.function(key)
        return found
