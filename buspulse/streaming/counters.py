"""General-purpose streaming jobs: running counts and sums, sliding window counts, and a JSON round trip."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.streaming import StreamingQuery

from buspulse.functions.times import hour_slot
from buspulse.operators.contacts import decode_contacts
from buspulse.operators.ordered import SlicedOrder
from buspulse.operators.rows import cached, alias_columns, precomputed
from buspulse.operators.scans import RunningSum
from buspulse.operators.windows import SlidingWindows
from buspulse.sources.json_rows import stream_json_rows, write_json_rows
from buspulse.sources.outputs import AppendTable, UpsertTable
from buspulse.sources.tables import read_table
from buspulse.streaming.job import (
    MIN_LONG,
    BatchStateStore,
    StreamJob,
    Workspace,
    await_all,
)

DRAW_WINDOWS = SlidingWindows(size_ms=5, slide_ms=2)


class WordTotalsJob(StreamJob):
    """Look up each word ID in ``dictionary`` and upsert a JSON line whenever a word's total changes.

    Events are aggregated by ID before the join, so a frequent word never becomes a hot join key.
    """

    source = "word_draws"

    def __init__(self, workspace: Workspace, dictionary: DataFrame) -> None:
        super().__init__(workspace)
        self.totals = UpsertTable(
            workspace.output / "totals", ["word_id", "word"], file_format="json"
        )
        self._dictionary = dictionary

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        return [
            self.workspace.start(
                "totals",
                stream.groupBy("word_id").count(),
                self._look_up,
                mode="update",
            )
        ]

    def result(self) -> DataFrame:
        return (
            self.totals.read()
            .groupBy("word")
            .agg(F.sum("occurrences").alias("occurrences"))
        )

    def _look_up(self, counts: DataFrame, batch_id: int) -> None:
        grouped_by_word = counts.join(self._dictionary, "word_id").groupBy(
            "word_id", "word"
        )
        # Materialize the counts so that Spark's state store is fully updated, even if the join skips reading them.
        with precomputed(counts):
            self.totals.upsert(
                grouped_by_word.agg(F.sum("count").alias("occurrences")), batch_id
            )


def streaming_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Count the occurrences of each dictionary word in ``word_draws``."""
    return WordTotalsJob.result_for(
        spark, tables, dictionary=read_table(spark, tables, "word_list")
    )


class SlidingCountJob(StreamJob):
    """Count events per word ID in sliding windows and write CSV. The size need not be a multiple of the slide.

    Each batch is merged into the stored counts of the affected windows, so late events are never dropped.
    """

    source = "word_draws"

    def __init__(
        self, workspace: Workspace, windows: SlidingWindows = DRAW_WINDOWS
    ) -> None:
        super().__init__(workspace)
        self.counts = UpsertTable(
            workspace.output / "counts",
            ["word_id", "window_start"],
            ["hour_slot"],
            "csv",
        )
        self._windows = windows

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        return [
            self.workspace.start(
                "counts", stream.select("word_id", "ts_ms").dropna(), self._add
            )
        ]

    def result(self) -> DataFrame:
        return self.counts.read().drop("hour_slot")

    def _add(self, events: DataFrame, batch_id: int) -> None:
        windowed_events = events.select(
            "word_id", explode(self._windows.starts(col("ts_ms"))).alias("window_start")
        )
        count_columns = alias_columns(
            window_end=self._windows.end(),
            event_count=lit(1),
            hour_slot=hour_slot(col("window_start")),
        )
        self.counts.merge(
            windowed_events.select("*", *count_columns), batch_id, self._totals
        )

    @staticmethod
    def _totals(partial_counts: DataFrame) -> DataFrame:
        grouped_by_window = partial_counts.groupBy(
            "word_id", "window_start", "window_end", "hour_slot"
        )
        return grouped_by_window.agg(F.sum("event_count").alias("event_count"))


def sliding_event_count(spark: SparkSession, tables: str) -> DataFrame:
    """Count events per word ID in 5 ms windows that slide every 2 ms."""
    return SlidingCountJob.result_for(spark, tables)


class RunningSumJob(StreamJob):
    """Emit the running sum of ``tel`` by country for each contact."""

    source = "contacts"
    _FEED = SlicedOrder(keys=("country",), order=("seq_no",), slice_width=2**16)

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self.sums = AppendTable(workspace.output / "sums")
        self._totals = BatchStateStore(workspace, "totals")

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        contacts = (
            decode_contacts(stream).select("seq_no", "addr.country", "tel").dropna()
        )
        return [self.workspace.start("sums", contacts, self._add)]

    def result(self) -> DataFrame:
        return self.sums.read()

    def _add(self, contacts: DataFrame, batch_id: int) -> None:
        with cached(contacts):
            contacts_with_state = self._totals.plus(contacts, batch_id)
            totals = contacts_with_state.groupBy("country").agg(
                F.sum("tel").alias("tel")
            )
            self._totals.save(totals.withColumn("seq_no", lit(MIN_LONG)), batch_id)
            running_sums = self._FEED.scan(
                contacts_with_state, running_sum=RunningSum("tel")
            )
            self.sums.append(
                running_sums.filter("not carried").drop("carried"), batch_id
            )


def contact_running_sum(spark: SparkSession, tables: str) -> DataFrame:
    """Return each contact with the running sum of ``tel`` for its country."""
    return RunningSumJob.result_for(spark, tables)


def json_row_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the contacts as ``(f0, f1)`` JSON messages, stream them back and return the received rows."""
    workspace = Workspace.temporary(spark)
    topic_dir = workspace.output / "messages"
    received_table = AppendTable(workspace.output / "received")
    pairs = read_table(spark, tables, "contacts").selectExpr(
        "contact_id as f0", "info as f1"
    )
    write_json_rows(pairs, topic_dir)
    await_all(
        [
            workspace.start(
                "received",
                stream_json_rows(topic_dir, pairs.schema),
                received_table.append,
            )
        ]
    )
    return received_table.read()
