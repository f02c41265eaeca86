"""Batch small writes from concurrent loads, since every write costs a Spark job and a file."""

from collections import deque
from collections.abc import Callable, Sequence
from concurrent.futures import Future
from threading import Lock


class GroupCommit:
    """Serializes writes from multiple threads, batching rows that arrive during one write into the next.

    Callers can hold ``lock`` to block writes.
    """

    def __init__(self, write_fn: Callable[[list[tuple]], None]):
        self.lock = Lock()
        self._write = write_fn
        self._waiting: deque[tuple[Sequence[tuple], Future]] = deque()

    def add(self, rows: Sequence[tuple]) -> None:
        """Block until ``rows`` are written. A failed write raises in every caller with rows in that batch."""
        future = Future()
        self._waiting.append((rows, future))
        with self.lock:
            if not future.done():
                self._write_waiting()
        future.result()

    def _write_waiting(self) -> None:
        batch = [self._waiting.popleft() for _ in range(len(self._waiting))]
        try:
            self._write([row for rows, _ in batch for row in rows])
        except BaseException as error:
            for _, future in batch:
                future.set_exception(error)
        else:
            for _, future in batch:
                future.set_result(None)
