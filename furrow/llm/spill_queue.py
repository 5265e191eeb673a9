"""A priority queue that keeps what doesn't fit in memory in sorted temporary files."""

from __future__ import annotations

import heapq
import pickle
import tempfile
from typing import IO, Any


class SpillQueue:
    """Entries come out in order, whatever their number; at most ``limit`` are held in memory, and one of each file."""

    def __init__(self, limit: int):
        self.limit = limit
        self.held: list[Any] = []
        self.files: list[tuple[Any, int, IO[bytes]]] = []
        self.spilled = 0

    def push(self, entry: Any) -> None:
        heapq.heappush(self.held, entry)
        if len(self.held) > self.limit:
            file = tempfile.TemporaryFile()
            for x in sorted(self.held):
                pickle.dump(x, file)
            file.seek(0)
            self.held = []
            self.spilled += 1
            self._read(self.spilled, file)

    def _read(self, number: int, file: IO[bytes]) -> None:
        try:
            heapq.heappush(self.files, (pickle.load(file), number, file))
        except EOFError:
            file.close()

    def first(self) -> Any:
        """The smallest entry, or None."""
        heads = [x[0] for x in (self.held[:1], [f[0] for f in self.files[:1]]) if x]
        return min(heads, default=None)

    def pop(self) -> Any:
        if self.files and (not self.held or self.files[0][0] < self.held[0]):
            entry, number, file = heapq.heappop(self.files)
            self._read(number, file)
            return entry
        return heapq.heappop(self.held)
