"""A Parquet table with upsert semantics that keeps the latest row for each key."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from scoreloom.operators.scores import latest_rows
from scoreloom.sources.folders import Folder

MAX_SEGMENTS = 32
MAX_TRACKED_DELIVERIES = 1000


class _TableState(NamedTuple):
    """Table metadata: the schema, recently applied delivery ids and versions holding live data."""

    schema: str
    applied: list[str]
    segments: list[str]


@dataclass(frozen=True)
class KeyedTable:
    """Merge-on-read upserts over plain Parquet, one published version of ``folder`` per delivery.

    Rewriting a large table for every small delivery would be too expensive. A merge therefore
    writes only the delivery's rows as a delta segment, and reads deduplicate across segments.
    Once the deltas reach the size of the base, the next merge compacts all segments into a new
    base, so each row is rewritten only a few times.
    """

    folder: Folder
    keys: Sequence[str] = ("model", "id")
    order: str = "written_at"

    def merge(self, delivery_id: str, df: DataFrame, unique: bool = False) -> bool:
        """Atomically upsert a delivery. Return False if it has already been applied.

        Skipping known delivery ids is only an optimisation, as the merge itself is idempotent.
        Set ``unique`` if ``df`` has no duplicate keys, to avoid a shuffle on the first delivery.
        Deltas are written as is, since they are deduplicated on read anyway.
        """
        state = (
            self._state()
            if self.folder.is_finished()
            else _TableState(df.schema.toDDL(), [], [])
        )
        if delivery_id in state.applied:
            return False
        df = df.select(*StructType.fromDDL(state.schema).names)
        segments = state.segments
        if self._needs_new_base(segments):
            df = df.unionByName(self._stored(state))
            segments = []
            unique = False
        if not (unique or segments):
            df = latest_rows(df, self.keys, self.order)
        with self.folder.publish() as version:
            (version / "rows").write_table(df)
            applied_ids = [*state.applied, delivery_id][-MAX_TRACKED_DELIVERIES:]
            state = _TableState(state.schema, applied_ids, [*segments, version.name])
            version.write_json("state.json", state._asdict())
        return True

    def read(self) -> DataFrame:
        """Return the latest row for each key, as of the last committed merge."""
        state = self._state()
        df = self._stored(state)
        return latest_rows(df, self.keys, self.order) if len(state.segments) > 1 else df

    def obsolete_versions(self) -> list[Folder]:
        """Return the versions that were compacted into a later base and are no longer read."""
        base = self.folder / self._state().segments[0]
        return [
            version
            for version in self.folder.versions()
            if version.number < base.number
        ]

    def _state(self) -> _TableState:
        return _TableState(**self.folder.current().read_json("state.json"))

    def _stored(self, state: _TableState) -> DataFrame:
        paths = [(self.folder / segment / "rows").path for segment in state.segments]
        return self.folder.spark.read.schema(state.schema).parquet(*paths)

    def _needs_new_base(self, segments: Sequence[str]) -> bool:
        if len(segments) < 2:
            return False
        base_size, *delta_sizes = [
            (self.folder / segment).size() for segment in segments
        ]
        return sum(delta_sizes) >= base_size or len(segments) >= MAX_SEGMENTS
