"""Training checkpoints on shared storage, so an interrupted job can resume from its last pass."""

import hashlib
import io
import logging
import uuid
from collections.abc import Mapping
from zipfile import BadZipFile

import numpy as np

from scoreloom.sources.folders import Folder

log = logging.getLogger(__name__)


class CheckpointStore:
    """Writes one checksummed file per pass, in a subfolder keyed by a hash of ``settings``.

    The settings must identify the recipe and its input rows, so that a fit never resumes from
    another fit's checkpoint. Once a checkpoint is fully written, the previous one written by this
    instance is deleted.
    """

    def __init__(self, folder: Folder, settings: str) -> None:
        self._folder = folder / hashlib.sha256(settings.encode()).hexdigest()[:16]
        self._written: str | None = None

    def record(self, n_passes: int, arrays: Mapping[str, np.ndarray]) -> None:
        """Save the state needed to resume training after ``n_passes`` passes."""
        buffer = io.BytesIO()
        filename = f"{n_passes:08d}-{uuid.uuid4().hex[:8]}.npz"
        np.savez(buffer, **arrays)
        self._folder.write_bytes(filename, buffer.getvalue())
        if self._written:
            self._folder.discard(self._written)
        self._written = filename

    def latest(self) -> tuple[int, dict[str, np.ndarray]] | None:
        """Return the latest checkpoint's pass count and arrays, skipping incomplete files."""
        for filename in reversed(self._folder.names()):
            try:
                with np.lib.npyio.NpzFile(
                    io.BytesIO(self._folder.read_bytes(filename))
                ) as checkpoint:
                    return int(filename.partition("-")[0]), dict(checkpoint)
            except BadZipFile:
                log.warning(
                    "skipping the incomplete %s", (self._folder / filename).path
                )
        return None
