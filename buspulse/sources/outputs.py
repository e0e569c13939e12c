"""Output tables with exactly-once writes, keyed by batch ID.

Tables store plain data files under ``<partition>=<value>/.../batch=<n>/``. Each batch is written to a
hidden staging folder and committed by rename, skipping folders that are already committed. Readers never
see a partially written folder, and replaying a batch after a failure is idempotent. Like Spark
checkpoints, this requires a file system with atomic renames and a single writer per table.
"""

import json
import logging
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit
from pyspark.sql.types import LongType, StructType

from buspulse.operators.rows import all_of, last_per_key
from buspulse.sources.folders import Location, OwnFolder

BATCH_COLUMN = "batch"
_SCHEMA_FILE = "_schema.json"
# The rename commits the batch, so no _SUCCESS marker is needed.
_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
_PREVIEW_ROWS = 20
_COMPACTION_INTERVAL_BATCHES = 16

# At DEBUG level, logs a preview of every batch written.
log = logging.getLogger(__name__)


class _BatchedTable:
    """Base class providing the folder layout and commit protocol for all output tables."""

    def __init__(
        self,
        folder: Location,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> None:
        self.folder = folder
        self.partition_by = list(partition_by)
        self.file_format = file_format

    def exists(self) -> bool:
        return (self.folder / _SCHEMA_FILE).exists()

    def create(self, schema: StructType) -> None:
        """Persist the schema so that the table is readable while empty. Called automatically on the first write."""
        if not self.exists():
            with self.folder.scratch() as staging:
                (staging / _SCHEMA_FILE).write_text(schema.json())
                (staging / _SCHEMA_FILE).move_to(self.folder / _SCHEMA_FILE)

    def next_batch_id(self) -> int:
        return max(self._batch_ids(), default=-1) + 1

    def _publish(self, rows: DataFrame, batch_id: int | None) -> dict[str, OwnFolder]:
        """Write a batch, defaulting to the next batch ID, and return the newly committed folders by partition."""
        self.create(rows.schema)
        if batch_id is None:
            batch_id = self.next_batch_id()
        published = {}
        with self.folder.scratch() as staging:
            staged = staging / "rows"
            rows.write.save(
                staged.path,
                self.file_format,
                partitionBy=self.partition_by,
                **_WRITE_OPTIONS,
            )
            for partition in (
                staged.matches(_partition_glob(self.partition_by))
                if self.partition_by
                else [""]
            ):
                target = self._batch_folder(partition, batch_id)
                if not self._holds(partition, batch_id):
                    (staged / partition).move_to(target)
                    published[partition] = OwnFolder(target.spark, target.path)
        if log.isEnabledFor(logging.DEBUG):
            batch_df = (
                self._reader(rows.schema)
                .load(self.folder.path)
                .where(col(BATCH_COLUMN) == batch_id)
            )
            log.debug(
                "%s\n%s",
                self.folder,
                batch_df.limit(_PREVIEW_ROWS).toPandas().to_string(index=False),
            )
        return published

    def _holds(self, partition: str, batch_id: int) -> bool:
        return self._batch_folder(partition, batch_id).exists()

    def _batch_folder(self, partition: str, batch_id: int) -> Location:
        return self.folder / partition / f"{BATCH_COLUMN}={batch_id}"

    def _batches(self, before: int | None = None) -> dict[str, list[int]]:
        """Return the batch IDs in each partition, optionally only those less than ``before``."""
        batches = defaultdict(list)
        for folder in self.folder.matches(
            _partition_glob([*self.partition_by, BATCH_COLUMN])
        ):
            partition, _, batch_dir = folder.rpartition("/")
            batch_id = int(batch_dir.removeprefix(f"{BATCH_COLUMN}="))
            if before is None or batch_id < before:
                batches[partition].append(batch_id)
        return batches

    def _batch_ids(self) -> set[int]:
        return set().union(*self._batches().values())

    def _schema(self) -> StructType:
        if not self.exists():
            raise FileNotFoundError(f"nothing has been written to {self.folder} yet")
        return StructType.fromJson(json.loads((self.folder / _SCHEMA_FILE).read_text()))

    def _reader(self, schema: StructType) -> DataFrameReader:
        read_schema = StructType(list(schema)).add(BATCH_COLUMN, LongType())
        return (
            self.folder.spark.read.format(self.file_format)
            .schema(read_schema)
            .option("basePath", self.folder.path)
        )

    def _load(self, batches: Collection[tuple[str, int]]) -> DataFrame:
        """Load the rows of the given ``(partition, batch_id)`` pairs, including the batch ID column."""
        schema = self._schema()
        if not batches:
            return (
                self.folder.spark.createDataFrame([], schema)
                .limit(0)
                .withColumn(BATCH_COLUMN, lit(0).cast("bigint"))
            )
        paths = [
            self._batch_folder(partition, batch_id).path
            for partition, batch_id in batches
        ]
        return self._reader(schema).load(paths).select(*schema.names, BATCH_COLUMN)

    def _in_partitions_of(self, stored_df: DataFrame, rows: DataFrame) -> DataFrame:
        """Prune ``stored_df`` to the partition values in ``rows``. Only those values are collected to the driver."""
        for name in self.partition_by:
            stored_df = stored_df.where(
                col(name).isin(
                    [row[name] for row in rows.select(name).distinct().collect()]
                )
            )
        return stored_df


class AppendTable(_BatchedTable):
    """Append-only table."""

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        self._publish(rows, batch_id)

    def insert_missing(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append only the rows whose key is not stored yet, so that repeated or resumed runs add no duplicates."""
        if self.exists():
            rows = rows.join(
                self._in_partitions_of(self.read(), rows), list(keys), "left_anti"
            ).select(*rows.columns)
        self.append(rows)

    def read(self) -> DataFrame:
        schema = self._schema()
        return self._reader(schema).load(self.folder.path).select(*schema.names)


class SnapshotTable(_BatchedTable):
    """Table in which each batch overwrites whole partitions, or the entire table if it is unpartitioned.

    The previous version is retained for batch replays and in-flight reads. Older versions are
    deleted if this instance wrote them.
    """

    def __init__(self, folder: Location, partition_by: Sequence[str] = ()) -> None:
        super().__init__(folder, partition_by)
        self._written: dict[str, list[OwnFolder]] = defaultdict(list)

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the partitions present in ``rows``."""
        for partition, folder in self._publish(rows, batch_id).items():
            versions = self._written[partition]
            versions.append(folder)
            if len(versions) > 2:
                versions.pop(0).remove()

    def merge(
        self,
        changes_df: DataFrame,
        batch_id: int,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Merge ``changes_df`` into the affected partitions.

        ``combine`` reduces the union of stored and new rows to one row per key.
        """
        if self.exists():
            changes_df = self._in_partitions_of(
                self.read(before=batch_id), changes_df
            ).unionByName(changes_df)
        self.replace(combine(changes_df), batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot prior to batch ID ``before``."""
        return self._load(self.versions(before).items()).drop(BATCH_COLUMN)

    def versions(self, before: int | None = None) -> dict[str, int]:
        """Return the latest batch ID of each partition, optionally considering only IDs less than ``before``."""
        return {
            partition: max(batch_ids)
            for partition, batch_ids in self._batches(before).items()
        }


class UpsertTable(_BatchedTable):
    """Merge-on-read table with one current row per key, for results where each batch updates only a few keys.

    Writes store only the changed rows, and reads select the latest revision of each key. Revisions are
    periodically compacted into a snapshot. A row's partition must be determined by its key.
    """

    def __init__(
        self,
        folder: Location,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> None:
        super().__init__(folder, partition_by, file_format)
        self.keys = list(keys)
        self._compacted = SnapshotTable(folder / "_compacted", partition_by)
        self._written: dict[tuple[str, int], OwnFolder] = {}

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Insert or update ``rows``, which must contain at most one row per key."""
        published = self._publish(rows, batch_id)
        # Text output also serves as a changelog for other readers, so it is never deleted.
        if self.file_format == "parquet":
            self._written |= {
                (partition, batch_id): folder for partition, folder in published.items()
            }
        if batch_id and batch_id % _COMPACTION_INTERVAL_BATCHES == 0:
            self.compact(before=batch_id)

    def merge(
        self,
        changes_df: DataFrame,
        batch_id: int,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert only the keys in ``changes_df``. ``combine`` reduces stored and new rows to one row per key."""
        if self.exists():
            stored_df = self._in_range_of(self._revisions(batch_id), changes_df)
            stored_df = stored_df.join(
                changes_df.select(*self.keys).distinct(), self.keys, "left_semi"
            )
            changes_df = self._newest(stored_df).unionByName(changes_df)
        self.upsert(combine(changes_df), batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest row per key, optionally considering only batch IDs less than ``before``."""
        revisions_df = self._revisions(before)
        return (
            revisions_df.drop(BATCH_COLUMN)
            if len(self._batch_ids()) <= 1
            else self._newest(revisions_df)
        )

    def touched_by(self, rows: DataFrame) -> DataFrame:
        """Read the current rows, pruned to the partitions and ``bigint`` key ranges of ``rows``."""
        return self._in_range_of(self.read(), rows)

    def compact(self, before: int) -> None:
        """Compact the batches with IDs less than ``before``. None of them may still be subject to replay.

        Revisions written by this instance are deleted at the next compaction, when readers no longer need them.
        """
        compacted_versions = self._compacted.versions()
        if changed_partitions := list(self._since_compaction(before)):
            self._compacted.replace(
                self._newest(self._revisions(before, changed_partitions)), before - 1
            )
        for partition, batch_id in list(self._written):
            if batch_id <= compacted_versions.get(partition, -1):
                self._written.pop((partition, batch_id)).remove()

    def _revisions(
        self, before: int | None, partitions: Collection[str] | None = None
    ) -> DataFrame:
        def filter_partitions(versions: dict) -> dict:
            return {
                name: value
                for name, value in versions.items()
                if partitions is None or name in partitions
            }

        uncompacted = filter_partitions(self._since_compaction(before))
        revisions_df = self._load(
            [
                (partition, batch_id)
                for partition in uncompacted
                for batch_id in uncompacted[partition]
            ]
        )
        if compacted_versions := filter_partitions(self._compacted.versions(before)):
            revisions_df = revisions_df.unionByName(
                self._compacted._load(compacted_versions.items())
            )
        return revisions_df

    def _since_compaction(self, before: int | None) -> dict[str, list[int]]:
        compacted_versions = self._compacted.versions(before)
        uncompacted = defaultdict(list)
        for partition, batch_ids in self._batches(before).items():
            for batch_id in batch_ids:
                if batch_id > compacted_versions.get(partition, -1):
                    uncompacted[partition].append(batch_id)
        return uncompacted

    def _newest(self, revisions_df: DataFrame) -> DataFrame:
        dedup_keys = list(dict.fromkeys([*self.keys, *self.partition_by]))
        return last_per_key(revisions_df, dedup_keys, [BATCH_COLUMN]).select(
            *self._schema().names
        )

    def _in_range_of(self, stored_df: DataFrame, rows: DataFrame) -> DataFrame:
        """Prune partitions, and skip files by min/max statistics, that cannot contain any key in ``rows``."""
        if bigint_keys := [
            name
            for name, dtype in rows.dtypes
            if name in self.keys and dtype == "bigint"
        ]:
            key_ranges = rows.agg(
                *[array(F.min(name), F.max(name)) for name in bigint_keys]
            ).first()
            stored_df = stored_df.where(
                all_of(
                    col(name).between(*bounds)
                    for name, bounds in zip(bigint_keys, key_ranges)
                )
            )
        return self._in_partitions_of(stored_df, rows)

    def _batch_ids(self) -> set[int]:
        return super()._batch_ids() | self._compacted._batch_ids()


def save(
    rows: DataFrame, folder: Location, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as the next version of a ``SnapshotTable`` and return the updated table contents."""
    table = SnapshotTable(folder, partition_by)
    table.replace(rows)
    return table.read()


def _partition_glob(columns: Sequence[str]) -> str:
    return "/".join(f"{name}=*" for name in columns)
