"""Time-series document storage, partitioned by collection and UTC date."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from buspulse.functions.text import folder_name
from buspulse.operators.rows import alias_columns
from buspulse.schemas import LONG, STRING, struct_of
from buspulse.sources.compaction import TARGET_FILE_BYTES, CompactableTable
from buspulse.sources.folders import Location
from buspulse.sources.tables import create_local_dataframe


class DocumentStore:
    """Document store partitioned by ``collection`` and ``doc_date``. Collections are created on first insert."""

    def __init__(self, folder: Location) -> None:
        self._table = CompactableTable(folder, partition_by=["folder", "doc_date"])

    def create(self, documents_df: DataFrame) -> None:
        """Register the schema of ``documents_df`` so that the store is readable while empty."""
        self._table.create(_with_folder(documents_df).schema)

    def insert(self, documents_df: DataFrame, batch_id: int) -> None:
        # Rebalance so that tasks don't each write a small file to every partition. This also splits skewed partitions.
        self._table.append(
            _with_folder(documents_df).hint("rebalance", *self._table.partition_by),
            batch_id,
        )

    def read(self, collection: str | None = None) -> DataFrame:
        """Read all documents or a single collection. Filtering by collection or ``doc_date`` prunes partitions."""
        documents_df = self._table.read()
        if collection is not None:
            documents_df = documents_df.filter(
                col("folder") == folder_name(lit(collection))
            )
        return documents_df.drop("folder")

    def find_one(self, collection: str, condition: Column) -> Row | None:
        """Return the earliest document in ``collection`` that matches ``condition``, or ``None``."""
        return (
            self.read(collection)
            .filter(condition)
            .orderBy("timestamp", "record_id")
            .first()
        )

    def compact(self, file_bytes: int = TARGET_FILE_BYTES) -> list[str]:
        """Merge each partition's small files, sorting by time, and return the rewritten partitions.

        Documents are unchanged, already compacted partitions are skipped, and the storage job can resume normally.
        """
        return self._table.compact(["timestamp", "record_id"], file_bytes)

    def inventory(self) -> DataFrame:
        """Return document, distinct metadata and file counts, time range and total bytes per collection and date."""
        aggregations = alias_columns(
            documents=count("*"),
            meta_values=count_distinct(
                coalesce("metadata.type", "metadata.license_plate")
            ),
            first_time=F.min("timestamp"),
            last_time=F.max("timestamp"),
        )
        file_stats = [
            (partition, len(sizes), sum(sizes))
            for partition, sizes in self._table.file_sizes().items()
        ]
        files_df = create_local_dataframe(
            self._table.folder.spark,
            file_stats,
            struct_of(partition=STRING, files=LONG, bytes=LONG),
        )
        stats_df = (
            self._table.read()
            .groupBy("folder", "collection", "doc_date")
            .agg(*aggregations)
        )
        return stats_df.join(
            files_df, self._table.partition() == files_df["partition"]
        ).drop("folder", "partition")


def _with_folder(documents_df: DataFrame) -> DataFrame:
    return documents_df.withColumn("folder", folder_name(col("collection")))
