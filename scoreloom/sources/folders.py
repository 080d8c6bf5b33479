"""Versioned folders with atomic publishing on any Hadoop file system.

Jobs never overwrite or delete a result. Each run writes a new version, ``v00000001``,
``v00000002``, ..., and marks it as published once all its files are complete. Readers use the
latest published version, so a rerun replaces a result atomically and an interrupted run has no
effect. Publishing does not rely on renames, so it is as safe on an object store as on HDFS.

A folder supports one writer at a time. Incrementally loaded tables (``KeyedTable``,
``load_counts``) depend on their older versions; any other old version can be safely deleted.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from functools import cached_property, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scoreloom.runtime import run_concurrently, get_checkpoint_dir, union_all

log = logging.getLogger(__name__)

_VERSION_DIGITS = 8
_PUBLISHED = "_PUBLISHED"
_SETTINGS_FILE = "_settings.json"
# Plans with more scans are slow to optimise; past this limit, Spark's split size bounds task size.
_MAX_SCANS = 100


@dataclass(frozen=True)
class Folder:
    """A file system path and the SparkSession used to access it."""

    spark: SparkSession = field(repr=False)
    path: str

    @classmethod
    def for_run(cls, spark: SparkSession, job_name: str) -> Folder:
        """Return a unique folder on shared storage, for a run with no explicit output path."""
        return (
            cls(spark, get_checkpoint_dir(spark))
            / "scoreloom"
            / f"{job_name}-{uuid.uuid4().hex[:12]}"
        )

    @classmethod
    @contextmanager
    def scratch(cls, spark: SparkSession, job_name: str) -> Iterator[Folder]:
        """Yield a temporary shared folder for intermediate tables, deleted on exit."""
        folder = cls.for_run(spark, job_name)
        try:
            yield folder
        finally:
            recursive = True
            folder._file_system.delete(folder._hadoop_path, recursive)

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def number(self) -> int:
        """The version number. Only valid for version folders."""
        return int(self.name.removeprefix("v"))

    @property
    def absolute(self) -> str:
        """The fully qualified path, as required for a table location."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    @property
    def uri(self) -> str:
        """The absolute, percent-encoded URI, for non-Spark readers and writers."""
        return (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        """Return whether the path is a single file, as it may be for a small table."""
        return self._file_system.getFileStatus(self._hadoop_path).isFile()

    def size(self) -> int:
        """Return the total size in bytes, including subfolders."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a new file. Intended for content of at most a few megabytes."""
        overwrite = False
        with closing(
            self._file_system.create((self / name)._hadoop_path, overwrite)
        ) as stream:
            stream.write(content)
        self._own_files.add(name)

    def read_bytes(self, name: str) -> bytes:
        with closing(self._file_system.open((self / name)._hadoop_path)) as stream:
            return stream.readAllBytes()

    def discard(self, name: str) -> None:
        """Delete a file written by this instance; raise ``PermissionError`` for any other file."""
        if name not in self._own_files:
            raise PermissionError(f"{(self / name).path} was not written here")
        recursive = False
        self._file_system.delete((self / name)._hadoop_path, recursive)
        self._own_files.remove(name)

    def write_json(self, name: str, value: Any) -> None:
        """Write a small JSON document, such as fitted statistics or run settings."""
        self.write_bytes(name, json.dumps(value).encode())

    def read_json(self, name: str) -> Any:
        return json.loads(self.read_bytes(name))

    def write_table(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write a DataFrame as Parquet and read it back, truncating its lineage."""
        df.write.partitionBy(*partition_by).parquet(self.path)
        stored_df = self.read_table(df.schema)
        return stored_df.select(*df.columns) if partition_by else stored_df

    def read_table(self, schema: StructType | str | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path)

    def read_in_tasks(self, schema: StructType, n_tasks: int) -> DataFrame:
        """Read unpartitioned ``write_table`` output in about ``n_tasks`` tasks, given enough files.

        Spark packs a scan's files into one task per core, so several smaller scans are unioned.
        """
        files = [
            (self / name).path for name in self.names() if name.endswith(".parquet")
        ]
        n_scans = min(
            n_tasks // self.spark.sparkContext.defaultParallelism,
            len(files),
            _MAX_SCANS,
        )
        if n_scans <= 1:
            return self.read_table(schema)
        reader = self.spark.read.schema(schema)
        return union_all(
            reader.parquet(*files[offset::n_scans]) for offset in range(n_scans)
        )

    def write_reports(self, **reports: DataFrame) -> dict[str, DataFrame]:
        """Write each DataFrame to ``reports/<name>`` and return the stored tables by name."""
        writes = [
            partial((self / "reports" / name).write_table, df)
            for name, df in reports.items()
        ]
        return dict(zip(reports, run_concurrently(self.spark, writes)))

    def report(self, name: str) -> DataFrame:
        """Read a table that ``write_reports`` wrote to this version."""
        return (self / "reports" / name).read_table()

    @contextmanager
    def publish(self, settings: str = "") -> Iterator[Folder]:
        """Yield an empty version folder and commit it as current if the block exits without error.

        ``settings`` records how the version was produced, for ``is_finished`` to compare.
        """
        last_number = next((attempt.number for attempt in self._attempts()), 0)
        version = self / f"v{last_number + 1:0{_VERSION_DIGITS}d}"
        yield version
        version.write_json(_SETTINGS_FILE, settings)
        # Readers only check that the marker exists, so a partial write is harmless.
        version.write_json(_PUBLISHED, True)
        log.info("published %s", version.path)

    def versions(self) -> Iterator[Folder]:
        """Iterate over the published versions, newest first."""
        return (
            version for version in self._attempts() if (version / _PUBLISHED).exists()
        )

    def current(self) -> Folder:
        """Return the latest published version."""
        for version in self.versions():
            return version
        raise FileNotFoundError(f"nothing has been published in {self.path}")

    def is_finished(self, settings: str = "") -> bool:
        """Return whether a current version exists and was produced with these settings."""
        version = next(self.versions(), None)
        return version is not None and version.read_json(_SETTINGS_FILE) == settings

    def _attempts(self) -> Iterator[Folder]:
        """Iterate over all versions, published or not, newest first.

        A streaming job creates thousands of versions, so entries are fetched lazily.
        """
        pattern = self / ("v" + "[0-9]" * _VERSION_DIGITS)
        sorted_entries = self._file_system.globStatus(pattern._hadoop_path) or []
        return (self / entry.getPath().getName() for entry in reversed(sorted_entries))

    @cached_property
    def _own_files(self) -> set[str]:
        return set()

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
