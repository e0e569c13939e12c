"""The core job with per-trigger progress metrics."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnull,
    lit,
    timestamp_millis,
    when,
)

from buspulse.operators.health import WINDOW_KEY
from buspulse.operators.rows import alias_columns
from buspulse.operators.windows import HEALTH_WINDOWS
from buspulse.sources.outputs import AppendTable
from buspulse.streaming.health import WindowAlarmJob


class MonitoredWindowAlarmJob(WindowAlarmJob):
    """Run the core job and log its watermark, timing, input rate, state size and late drops at every trigger.

    Metrics are written as part of each batch, so none are lost however the job is started or stopped. Records
    are aggregated per window before lateness is evaluated, so drops are counted in windows. The first trigger
    of each run has no input rate, and the job's very first trigger has no watermark.
    """

    _began: datetime | None = None
    _began_before: datetime | None = None

    @property
    def progress(self) -> AppendTable:
        return AppendTable(self.workspace.output / "progress")

    def result(self) -> DataFrame:
        """Return one row of progress metrics per trigger."""
        return self.progress.read()

    def _take(self, records_df: DataFrame, batch_id: int) -> None:
        self._began_before, self._began = self._began, datetime.now(UTC)
        super()._take(records_df, batch_id)

    def _update(
        self, records_df: DataFrame, prev_clock_ms: int, clock_ms: int, batch_id: int
    ) -> None:
        super()._update(records_df, prev_clock_ms, clock_ms, batch_id)
        duration_seconds = (datetime.now(UTC) - self._began).total_seconds()
        interval_seconds = (
            (self._began - self._began_before).total_seconds()
            if self._began_before
            else None
        )
        windowed_df = records_df.filter("fault is null").withColumn(
            "window_start", explode(HEALTH_WINDOWS.starts(col("event_ms")))
        )
        dropped_df = (
            windowed_df.filter(~HEALTH_WINDOWS.is_open(lit(prev_clock_ms)))
            .select(*WINDOW_KEY)
            .distinct()
        )
        watermark_ms = lit(
            prev_clock_ms - HEALTH_WINDOWS.grace_ms if prev_clock_ms else None
        ).cast("bigint")
        progress_cols = alias_columns(
            batch_id=lit(batch_id).cast("bigint"),
            trigger_time=lit(self._began),
            duration_ms=lit(1000 * duration_seconds).cast("bigint"),
            input_rows=count("*"),
            input_rows_per_second=count("*") / lit(interval_seconds).cast("double"),
            processed_rows_per_second=count("*") / duration_seconds,
            watermark=timestamp_millis(watermark_ms),
            newest_event_time=timestamp_millis(
                F.max(when(isnull("fault"), col("event_ms")))
            ),
            state_rows=lit(self._open_windows.state.latest().count()).cast("bigint"),
            state_bytes=lit(self._open_windows.state.size(batch_id)).cast("bigint"),
            late_windows_dropped=lit(dropped_df.count()).cast("bigint"),
        )
        self.progress.append(records_df.agg(*progress_cols), batch_id)
