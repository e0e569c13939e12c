"""Append-only table with small-file compaction.

A partition's compacted rows are stored in ``batch=-<n>``, which supersedes its first ``n`` batches. The folder is
committed with one atomic rename, after which readers skip the superseded folders and writers treat those batches as
committed. Compaction is therefore safe to interrupt at any point. Superseded folders are archived under ``_retired``.
"""

import math
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from itertools import accumulate, batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    concat_ws,
    count,
    lit,
    pmod,
    xxhash64,
)

from buspulse.schemas import LONG, STRING, struct_of
from buspulse.sources.folders import Location
from buspulse.sources.outputs import BATCH_COLUMN, AppendTable
from buspulse.sources.tables import create_local_dataframe

TARGET_FILE_BYTES = 128_000_000
RETIRED_FOLDER = "_retired"

# Files are split only when they exceed the target size by more than this factor.
_OVERSIZE_FACTOR = 1.25
# Limits the data broadcast and collected per pass, and the work lost if compaction is interrupted.
_PARTITIONS_PER_PASS = 512


class CompactableTable(AppendTable):
    """Partitioned append-only table. Partition values must be non-null and must not require path escaping."""

    def read(self) -> DataFrame:
        return self._rows(self._live_batches())

    def partition(self) -> Column:
        """Return a column with each row's partition path, relative to the table root."""
        segments = [
            concat(lit(f"{name}="), col(name).cast("string"))
            for name in self.partition_by
        ]
        return concat_ws("/", *segments)

    def file_sizes(self) -> dict[str, list[int]]:
        """Return the size in bytes of each live data file, grouped by partition."""
        sizes_by_folder = _list_file_sizes_by_folder(
            self.folder, [*self.partition_by, BATCH_COLUMN]
        )
        return {
            partition: [
                size
                for batch_id in batch_ids
                for size in sizes_by_folder[f"{partition}/{BATCH_COLUMN}={batch_id}"]
            ]
            for partition, batch_ids in self._live_batches().items()
        }

    def compact(
        self, sort_cols: Sequence[str], file_bytes: int = TARGET_FILE_BYTES
    ) -> list[str]:
        """Rewrite partitions with small or oversized files into files of up to roughly ``file_bytes``.

        Returns the rewritten partitions. Each file is sorted by ``sort_cols``, which must uniquely identify a row.
        Do not run concurrently with a write or another compaction. Reads planned beforehand must be replanned.
        """
        if file_bytes < 1:
            raise ValueError(f"file_bytes must be positive, got {file_bytes}")
        self._retire_replaced()
        live_batches = self._live_batches()
        target_file_counts = {
            partition: math.ceil(sum(sizes) / file_bytes)
            for partition, sizes in self.file_sizes().items()
            if max(live_batches.get(partition, [-1])) >= 0
            and (
                _needs_compaction(sizes, file_bytes)
                or max(sizes, default=0) > _OVERSIZE_FACTOR * file_bytes
            )
        }
        for partitions in batched(sorted(target_file_counts), _PARTITIONS_PER_PASS):
            pending = {
                partition: target_file_counts[partition] for partition in partitions
            }
            while pending:
                pending = self._merge(
                    {partition: live_batches[partition] for partition in pending},
                    pending,
                    sort_cols,
                    file_bytes,
                )
            self._retire_replaced()
        return sorted(target_file_counts)

    def _merge(
        self,
        batches: Mapping[str, list[int]],
        file_counts: Mapping[str, int],
        sort_cols: Sequence[str],
        file_bytes: int,
    ) -> dict[str, int]:
        """Rewrite ``batches`` into ``file_counts`` files. Return lower counts to retry for partitions that shrank."""
        source_df = self._rows(batches)
        retry_file_counts = {}
        with self.folder.scratch() as staging:
            staged = staging / "rows"
            self._one_task_per_file(source_df, file_counts, sort_cols).write.parquet(
                staged.path, partitionBy=self.partition_by
            )
            compacted_df = (
                self.folder.spark.read.schema(source_df.schema)
                .parquet(staged.path)
                .select(*source_df.columns)
            )
            if self._digests(compacted_df) != self._digests(source_df):
                raise OSError(
                    f"the merged files of {self.folder} differ from the stored ones, which stay in use"
                )
            for partition, sizes in _list_file_sizes_by_folder(
                staged, self.partition_by
            ).items():
                if _needs_compaction(sizes, file_bytes):
                    retry_file_counts[partition] = math.ceil(sum(sizes) / file_bytes)
                else:
                    (staged / partition).move_to(
                        self._batch_folder(partition, -max(batches[partition]) - 1)
                    )
        return retry_file_counts

    def _one_task_per_file(
        self, df: DataFrame, file_counts: Mapping[str, int], sort_cols: Sequence[str]
    ) -> DataFrame:
        task_ranges = zip(
            file_counts,
            file_counts.values(),
            accumulate(file_counts.values(), initial=0),
        )
        layout_df = create_local_dataframe(
            self.folder.spark,
            task_ranges,
            struct_of(_partition=STRING, _files=LONG, _first_task=LONG),
        )
        task_id = (col("_first_task") + pmod(xxhash64(*sort_cols), col("_files"))).cast(
            "int"
        )
        return (
            df.join(broadcast(layout_df), self.partition() == col("_partition"))
            .repartitionById(sum(file_counts.values()), task_id)
            .select(*df.columns)
            .sortWithinPartitions(*self.partition_by, *sort_cols)
        )

    def _digests(self, df: DataFrame) -> set[Row]:
        """Return the row count and checksum (sum of row hashes) of each partition."""
        checksum = F.sum(xxhash64(*df.columns).cast("decimal(20)"))
        return set(df.groupBy(self.partition()).agg(count("*"), checksum).collect())

    def _retire_replaced(self) -> None:
        """Move superseded batch folders to ``_retired`` so that plain Parquet readers ignore them."""
        for partition, batch_ids in self._batches().items():
            for batch_id in set(batch_ids) - set(_get_live_batch_ids(batch_ids)):
                retired_folder = (
                    self.folder
                    / RETIRED_FOLDER
                    / partition
                    / f"{BATCH_COLUMN}={batch_id}"
                )
                self._batch_folder(partition, batch_id).move_to(retired_folder)

    def _live_batches(self) -> dict[str, list[int]]:
        return {
            partition: _get_live_batch_ids(batch_ids)
            for partition, batch_ids in self._batches().items()
        }

    def _rows(self, batches: Mapping[str, list[int]]) -> DataFrame:
        partition_batches = [
            (partition, batch_id)
            for partition in batches
            for batch_id in batches[partition]
        ]
        return self._load(partition_batches).drop(BATCH_COLUMN)

    def _holds(self, partition: str, batch_id: int) -> bool:
        stored_ids = [
            int(name.removeprefix(f"{BATCH_COLUMN}="))
            for name in (self.folder / partition).matches(f"{BATCH_COLUMN}=*")
        ]
        return batch_id in stored_ids or batch_id < _count_compacted_batches(stored_ids)

    def _batch_ids(self) -> set[int]:
        return {
            batch_id if batch_id >= 0 else -batch_id - 1
            for batch_id in super()._batch_ids()
        }


def _count_compacted_batches(batch_ids: Collection[int]) -> int:
    """Return the number of batches, starting from batch 0, covered by a partition's latest compacted folder."""
    return -min([0, *batch_ids])


def _get_live_batch_ids(batch_ids: Collection[int]) -> list[int]:
    num_compacted = _count_compacted_batches(batch_ids)
    return [batch_id for batch_id in batch_ids if abs(batch_id) >= num_compacted]


def _needs_compaction(sizes: Collection[int], file_bytes: int) -> bool:
    """Return whether the data would fit in fewer files, even at half the target file size."""
    return len(sizes) > math.ceil(2 * sum(sizes) / file_bytes)


def _list_file_sizes_by_folder(
    root: Location, partition_cols: Sequence[str]
) -> dict[str, list[int]]:
    sizes = defaultdict(list)
    for path, size in root.file_sizes(
        "/".join([*(f"{name}=*" for name in partition_cols), "*.parquet"])
    ).items():
        sizes[path.rpartition("/")[0]].append(size)
    return sizes
