"""Task-local arrays and priority queues that spill to disk when they exceed a memory limit."""

import heapq
import os
import tempfile
from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import chain

import numpy as np


@dataclass(frozen=True)
class Workspace:
    """A task's spill directory and the memory limit for each array or queue.

    Spill files in ``folder`` are anonymous, so they are cleaned up however the task ends. Without a
    folder, an array or queue can grow to ``unspilled_bytes``, beyond which the task fails rather
    than exhaust executor memory. Data is processed ``block`` tuples at a time.
    """

    folder: str | None = None
    memory_bytes: int = 2**24
    block: int = 2**15
    unspilled_bytes: int = 2**28

    def holds(self, n_bytes: int) -> bool:
        """Return whether ``n_bytes`` can stay in memory without spilling."""
        if self.folder is None and n_bytes > self.unspilled_bytes:
            raise MemoryError(
                f"{n_bytes} bytes have to spill: name a mounted Workspace.folder"
            )
        return self.folder is None or n_bytes <= self.memory_bytes

    def new_file(self):
        return tempfile.TemporaryFile(dir=self.folder)

    def zeros(self, length: int, dtype) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it exceeds the memory limit."""
        if self.holds(length * np.dtype(dtype).itemsize):
            return np.zeros(length, dtype)
        with self.new_file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))

    def joined(self, parts: Iterable[np.ndarray]) -> np.ndarray:
        """Concatenate arrays, memory-mapping the result if it exceeds the memory limit."""
        parts, buffered, n_bytes = iter(parts), [], 0
        for part in parts:
            buffered.append(part)
            n_bytes += part.nbytes
            if not self.holds(n_bytes):
                with self.new_file() as file:
                    file.writelines(array.tobytes() for array in chain(buffered, parts))
                    file.flush()
                    return np.asarray(np.memmap(file, part.dtype, "r+"))
        return np.concatenate(buffered)

    def slices(self, length: int) -> list[slice]:
        """Split ``range(length)`` into slices of at most ``block`` elements."""
        return [
            slice(start, min(start + self.block, length))
            for start in range(0, length, self.block)
        ]


class SpillingQueue:
    """A priority queue of 64-bit tuples, FIFO within each priority.

    Tuples are pushed and popped in runs. Runs that do not fit in memory spill to a file.
    """

    def __init__(self, workspace: Workspace):
        self._workspace = workspace
        self._priorities: list[int] = []
        self._runs: dict[int, deque] = {}
        self._file = None
        self._held = 0

    def __enter__(self) -> "SpillingQueue":
        return self

    def __exit__(self, *_) -> None:
        if self._file:
            self._file.close()

    def __bool__(self) -> bool:
        return bool(self._priorities)

    @property
    def lowest(self) -> int:
        return self._priorities[0]

    def push(self, priority: int, tuples: np.ndarray) -> None:
        if priority not in self._runs:
            self._runs[priority] = deque()
            heapq.heappush(self._priorities, priority)
        if self._workspace.holds(self._held + tuples.nbytes):
            self._held += tuples.nbytes
            self._runs[priority].append(tuples.tobytes())
        else:
            self._file = self._file or self._workspace.new_file()
            self._runs[priority].append(
                (self._file.seek(0, os.SEEK_END), tuples.nbytes)
            )
            self._file.write(tuples.tobytes())

    def pop(self, min_tuples: float) -> np.ndarray:
        """Pop the lowest priority's oldest runs until ``min_tuples`` is reached or none remain."""
        runs = self._runs[self.lowest]
        buffer = bytearray()
        while runs and len(buffer) < 8 * min_tuples:
            run = runs.popleft()
            if isinstance(run, bytes):
                self._held -= len(run)
                buffer += run
            else:
                self._file.seek(run[0])
                buffer += self._file.read(run[1])
        if not runs:
            del self._runs[heapq.heappop(self._priorities)]
        return np.frombuffer(buffer, dtype=np.int64)
