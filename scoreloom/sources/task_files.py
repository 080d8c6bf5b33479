"""Shared storage access for Python tasks via PyArrow, whose URI schemes differ from Hadoop's."""

from pyarrow.fs import FileSystem

# Maps Hadoop URI schemes to their PyArrow equivalents.
_SCHEMES = {
    "abfs": "abfs",
    "abfss": "abfss",
    "file": "file",
    "gs": "gs",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
    "viewfs": "viewfs",
}


def to_arrow_uri(uri: str) -> str | None:
    """Convert a ``Folder.uri`` to a PyArrow URI, or return ``None`` for an unsupported scheme."""
    scheme, _, rest = uri.partition(":")
    return f"{_SCHEMES[scheme]}:{rest}" if scheme in _SCHEMES else None


def open_folder(uri: str) -> tuple[FileSystem, str]:
    """Resolve a ``Folder.uri`` to a PyArrow file system and the folder's path on it."""
    if (arrow_uri := to_arrow_uri(uri)) is None:
        raise ValueError(f"tasks cannot open {uri}; use one of {', '.join(_SCHEMES)}")
    return FileSystem.from_uri(arrow_uri)
