"""Incremental exact deduplication of documents, using Structured Streaming and built-in functions.

1. A stream reads each new file once and appends each row's id, text digest and *locator* (file
   path and row number) to a *ledger* table. The text itself is not stored.
2. A stateful stream keeps one entry per digest in RocksDB, with no TTL: the id and locator of the
   kept row, and the row count. Duplicates are partially aggregated before the shuffle.
3. A *candidate* is a row whose entry points to another row. The full texts of both are fetched by
   locator and compared. Each candidate is verified once: when a later row replaces the kept row,
   the old one becomes a candidate itself, which links the earlier candidates to the new row.
4. After a hash collision, the rows with that digest are grouped by full text from then on.

Both streams are checkpointed and results are published atomically, so a run can be interrupted at
any point.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, struct, substring, translate, unhex

from scoreloom.functions import sql
from scoreloom.llm.documents import sanitize_text
from scoreloom.llm.workspace import Materializer, workspace
from scoreloom.operators.joins import lookup_join
from scoreloom.runtime import create_local_df
from scoreloom.sources.deliveries import MAX_FILES_PER_BATCH, stream_folder
from scoreloom.sources.folders import Folder
from scoreloom.streaming.queries import UNLOAD_STATE_SETTINGS, start

_LOCATOR_COLUMNS = ["file", "row_no"]
_LEDGER_SCHEMA = "doc_id BIGINT, digest BINARY, file STRING, row_no BIGINT"
_DUPLICATES_SCHEMA = (
    "key BINARY, file STRING, row_no BIGINT, keep_id BIGINT, group_size BIGINT, kept BOOLEAN,"
    " collided BOOLEAN"
)
# Maximum number of paths in the file filter when fetching texts; above this, all files are scanned.
_MAX_NAMED_FILES = 10_000


@dataclass(frozen=True)
class ExactDeduplicator:
    """Deduplicates the Parquet file or folder ``inbox``, persisting its state under ``state``.

    Among rows with equal text, the one with the largest ``doc_id`` is kept, regardless of arrival
    order. Null text is treated as empty, and a null id sorts lowest. Rows with the same id and text
    are all counted, but only one is kept. The inbox is append-only: files may be added, but not
    modified or deleted.

    Attributes:
        fold_case: Whether to lowercase A-Z before comparing. No other characters are case-folded.
        key_bytes: Length of the SHA-256 digest prefix used as the state key. A shorter key means
            smaller state and more text comparisons, but the same results.
    """

    inbox: Folder
    state: Folder
    fold_case: bool = True
    key_bytes: int = 32

    def catch_up(self, files_per_batch: int = MAX_FILES_PER_BATCH) -> None:
        """Ingest the files added since the last call and publish updated results."""
        self._fix_settings()
        self._extend_ledger(files_per_batch)
        if self.state.is_finished(fingerprint := self._rows_seen()):
            return
        with workspace(self.state.spark, "exact-duplicates") as materialize:
            groups_df = materialize(
                self._updated_entries(files_per_batch).filter("group_size > 1")
            )
            ledger_df = self._ledger().withColumn("key", self._key())
            duplicates_df = materialize(
                _flag_kept_rows(
                    lookup_join(ledger_df, groups_df, ["key"]), collided=False
                )
            )
            if not (
                collided_keys_df := self._collided_keys(duplicates_df, materialize)
            ).isEmpty():
                duplicates_df = self._regrouped(
                    duplicates_df, collided_keys_df, materialize
                )
            with self.state.publish(fingerprint) as version:
                (version / "copies").write_table(duplicates_df)

    def verdicts(self) -> DataFrame:
        """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``."""
        return self._judged_ledger().drop(*_LOCATOR_COLUMNS)

    def kept_documents(self) -> DataFrame:
        """Return the deduplicated rows with all their columns, as of the last ``catch_up``."""
        source_df = self.inbox.read_table()
        located_df = _select_with_locator(
            source_df, struct(*map(sql.identifier, source_df.columns)).alias("row")
        )
        return located_df.join(
            self._judged_ledger().filter("kept"), _LOCATOR_COLUMNS, "semi"
        ).select("row.*")

    def _fix_settings(self) -> None:
        settings = f"{self.inbox.uri} {self.fold_case} {self.key_bytes}"
        folder = self.state / "setup"
        if not folder.is_finished(settings):
            if any(folder.versions()):
                raise ValueError(
                    f"{self.state.path} belongs to another inbox or other settings"
                )
            with folder.publish(settings):
                pass

    def _extend_ledger(self, files_per_batch: int) -> None:
        # The streaming file source only accepts a single file as a glob pattern.
        parent = self.inbox.path.rstrip("/").removesuffix(self.inbox.name)
        source_path = (
            f"{parent}{{{self.inbox.name}}}"
            if self.inbox.is_file()
            else self.inbox.path
        )
        entries_df = _select_with_locator(
            stream_folder(self.state.spark, source_path, files_per_batch),
            col("doc_id").cast("long"),
            unhex(sha2(self._text(), 256)).alias("digest"),
        )
        writer = entries_df.writeStream.format("parquet").option(
            "path", (self.state / "ledger").path
        )
        start(writer, self.state / "reading", None).awaitTermination()

    def _updated_entries(self, files_per_batch: int) -> DataFrame:
        """Run the stateful stream to the end of the ledger, then read its state store directly."""
        spark = self.state.spark
        folder = self.state / "digests"
        if self._ledger().isEmpty():
            return _aggregate_duplicate_groups(self._ledger(), self._key().alias("key"))
        ledger_stream = stream_folder(
            spark, (self.state / "ledger").path, files_per_batch
        )
        writer = (
            _aggregate_duplicate_groups(ledger_stream, self._key())
            .writeStream.outputMode("update")
            .format("noop")
        )
        query = start(
            writer,
            folder,
            None,
            growing_state=True,
            more_defaults=UNLOAD_STATE_SETTINGS,
        )
        query.awaitTermination()
        state_df = spark.read.format("statestore").load((folder / "checkpoint").path)
        return state_df.select("key.*", "value.*").toDF("key", "keeper", "group_size")

    def _collided_keys(
        self, duplicates_df: DataFrame, materialize: Materializer
    ) -> DataFrame:
        """Verify the new candidates and return all keys known to have a hash collision.

        The texts for a key are all equal if their minimum and maximum are equal.
        """
        previous_df = self._copies()
        candidates_df = duplicates_df.filter("NOT kept").join(
            previous_df.filter("NOT kept"), _LOCATOR_COLUMNS, "anti"
        )
        kept_df = duplicates_df.filter("kept").join(
            candidates_df.select("key").distinct(), "key", "semi"
        )
        texts_df = self._fetch(
            locators_df := materialize(
                candidates_df.unionByName(kept_df).select("key", *_LOCATOR_COLUMNS)
            )
        )
        has_collision = (F.min("text") != F.max("text")).alias("collided")
        compared_df = materialize(
            texts_df.groupBy("key").agg(has_collision, count("*").alias("n_texts"))
        )
        if (
            compared_df.selectExpr("nvl(sum(n_texts), 0)").first()[0]
            != locators_df.count()
        ):
            raise FileNotFoundError(
                f"rows that were seen before are gone from {self.inbox.path}"
            )
        new_keys_df, previous_keys_df = (
            df.filter("collided").select("key") for df in (compared_df, previous_df)
        )
        return new_keys_df.union(previous_keys_df).distinct()

    def _regrouped(
        self,
        duplicates_df: DataFrame,
        collided_keys_df: DataFrame,
        materialize: Materializer,
    ) -> DataFrame:
        collided_df, verified_df = (
            lookup_join(duplicates_df, collided_keys_df, ["key"], how)
            for how in ("semi", "anti")
        )
        texts_df = materialize(
            self._fetch(collided_df.select("key", *_LOCATOR_COLUMNS))
        )
        regrouped_df = lookup_join(
            texts_df,
            materialize(_aggregate_duplicate_groups(texts_df, col("text"))),
            ["text"],
        )
        return verified_df.unionByName(_flag_kept_rows(regrouped_df, collided=True))

    def _fetch(self, locators_df: DataFrame) -> DataFrame:
        """Join each locator to its ``doc_id`` and ``text`` from the source files."""
        files = (
            locators_df.select("file").distinct().limit(_MAX_NAMED_FILES + 1).collect()
        )
        source_df = _select_with_locator(
            self.inbox.read_table(), col("doc_id").cast("long"), "text"
        )
        if len(files) <= _MAX_NAMED_FILES:
            source_df = source_df.filter(col("file").isin([file for (file,) in files]))
        return lookup_join(source_df, locators_df, _LOCATOR_COLUMNS).withColumn(
            "text", self._text()
        )

    def _judged_ledger(self) -> DataFrame:
        if not self.state.is_finished(self._rows_seen()):
            raise RuntimeError("the last run was stopped half-way; call catch_up again")
        joined_df = self._ledger().join(self._copies(), _LOCATOR_COLUMNS, "left")
        return joined_df.selectExpr(
            "doc_id",
            "nvl2(kept, keep_id, doc_id) AS keep_id",
            "nvl(group_size, 1) AS group_size",
            "nvl(kept, true) AS kept",
            "digest",
            *_LOCATOR_COLUMNS,
        )

    def _copies(self) -> DataFrame:
        """Return the latest published results for rows that share their key with another row."""
        if version := next(self.state.versions(), None):
            return (version / "copies").read_table(_DUPLICATES_SCHEMA)
        return create_local_df(self.state.spark, [], _DUPLICATES_SCHEMA)

    def _ledger(self) -> DataFrame:
        return (self.state / "ledger").read_table(_LEDGER_SCHEMA)

    def _rows_seen(self) -> str:
        return f"{self._ledger().count()} rows"

    def _text(self) -> Column:
        text = sanitize_text()
        return (
            translate(text, ascii_uppercase, ascii_lowercase)
            if self.fold_case
            else text
        )

    def _key(self) -> Column:
        return substring("digest", 1, self.key_bytes)


def _select_with_locator(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` plus the row locator, even if a data column is named ``_metadata``."""
    metadata = df.metadataColumn("_metadata")
    return df.select(
        *columns, metadata.file_path.alias("file"), metadata.row_index.alias("row_no")
    )


def _aggregate_duplicate_groups(df: DataFrame, key: Column) -> DataFrame:
    kept_row = F.max(struct("doc_id", *_LOCATOR_COLUMNS)).alias("keeper")
    return df.groupBy(key).agg(kept_row, count("*").alias("group_size"))


def _flag_kept_rows(members_df: DataFrame, collided: bool) -> DataFrame:
    return members_df.selectExpr(
        "key",
        *_LOCATOR_COLUMNS,
        "keeper.doc_id AS keep_id",
        "group_size",
        "file = keeper.file AND row_no = keeper.row_no AS kept",
        f"{collided} AS collided",
    )
