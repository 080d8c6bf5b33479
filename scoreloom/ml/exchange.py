"""All-reduce (sum) across concurrent tasks, using a folder on shared storage.

Spark's ``allGather`` would route every task's vector through the driver to every other task, and
takes a second per call. This implementation uses a reduce-scatter followed by an all-gather
(Patarasuk and Yuan, 2009), so each task transfers about three vectors regardless of the task count.
"""

import time

import numpy as np

from scoreloom.sources.task_files import open_folder

# Spark aborts a whole barrier stage if one task fails, so only a storage fault hits this timeout.
_TIMEOUT_SECONDS = 3600


class Exchange:
    """The communicator for task ``rank`` of ``size``. All tasks must make the same calls in order."""

    def __init__(self, uri: str, rank: int, size: int) -> None:
        self._files, self._folder = open_folder(uri)
        self._files.create_dir(self._folder)
        self._rank, self._size, self._step = rank, size, 0

    def add(self, values: np.ndarray) -> np.ndarray:
        """Return the element-wise sum of all tasks' equal-length int64 vectors."""
        start, stop = (
            len(values) * rank // self._size for rank in (self._rank, self._rank + 1)
        )
        return np.concatenate(self._swap(sum(self._swap(values, start, stop))))

    def _swap(
        self, values: np.ndarray, start: int = 0, stop: int | None = None
    ) -> list:
        """Publish this task's vector and fetch the ``start:stop`` slice of every task's vector."""
        self._step += 1
        output_path = self._path(self._step, self._rank)
        with self._files.open_output_stream(f"{output_path}.part") as stream:
            stream.write(values)
        self._files.move(f"{output_path}.part", output_path)
        chunks = [
            values[start:stop] if rank == self._rank else self._fetch(rank, start, stop)
            for rank in range(self._size)
        ]
        # Every task has reached this step, so the previous step's file is safe to delete.
        if self._step > 1:
            self._files.delete_file(self._path(self._step - 1, self._rank))
        return chunks

    def _fetch(self, rank: int, start: int, stop: int | None) -> np.ndarray:
        path = self._path(self._step, rank)
        start_time = time.monotonic()
        while not self._files.get_file_info(path).is_file:
            if (elapsed := time.monotonic() - start_time) > _TIMEOUT_SECONDS:
                raise TimeoutError(f"task {rank} has not written {path}")
            time.sleep(min(0.001 + elapsed / 10, 1))
        with self._files.open_input_file(path) as file:
            file.seek(8 * start)
            return np.frombuffer(
                file.read(None if stop is None else 8 * (stop - start)), np.int64
            )

    def _path(self, step: int, rank: int) -> str:
        return f"{self._folder}/{step}-{rank}"
