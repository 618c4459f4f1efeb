"""A bounded memory of computed values."""

from __future__ import annotations


class Recent(dict):
    """Keeps at least the last ``keep`` keys that were added or found again, and at most twice as many."""

    def __init__(self, keep: int):
        super().__init__()
        self.keep = keep
        self.older: dict = {}

    def __missing__(self, key):
        value = self.older[key]
        self.add(key, value)
        return value

    def add(self, key, value) -> None:
        if len(self) >= self.keep:
            self.older = dict(self)
            self.clear()
        self[key] = value


_held: dict = {}


def held(build, *args):
    """``build(*args)``, kept in this Python worker for the tasks to come until one asks for something else.

    Spark reuses its workers, so each of them holds one operator's memory at a time.
    """
    key = (build.__module__, build.__qualname__, *args)
    if key not in _held:
        _held.clear()
        _held[key] = build(*args)
    return _held[key]
