"""Window state that is kept across micro-batches until event time closes the window."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, every, lit

from buspulse.operators.health import WINDOW_KEY
from buspulse.operators.rows import alias_columns, precomputed
from buspulse.operators.windows import SlidingWindows
from buspulse.streaming.job import BatchStateStore, Workspace, run_writes_concurrently

# Called with the flagged windows and the batch ID.
WindowSink = Callable[[DataFrame, int], None]


class OpenWindowState:
    """State of the windows that have not closed yet. Windows are emitted with three flags:

    - ``changed``: the batch added data to the window;
    - ``fires``: the window has just become due, or was already due and has changed;
    - ``closes``: the window is being emitted for the last time.
    """

    def __init__(self, workspace: Workspace, windows: SlidingWindows) -> None:
        self.state = BatchStateStore(workspace, "open_windows")
        self._windows = windows
        self._ended = workspace.checkpoint / "input_ended"

    def update(
        self,
        updates_df: DataFrame,
        agg_exprs: Sequence[Column],
        clock_ms: int,
        batch_id: int,
        *sinks: WindowSink
    ) -> None:
        """Merge ``updates_df`` into the window state at event time ``clock_ms`` and emit the windows to ``sinks``."""
        if self._ended.exists():
            raise ValueError(
                "records arrived after the end of the input was declared; start a new workspace"
            )
        is_due = self._windows.is_due(lit(clock_ms))
        is_open = self._windows.is_open(lit(clock_ms))
        flag_cols = alias_columns(
            changed=~every("carried"),
            fires=is_due & bool_or("waits"),
            closes=~is_open,
            waits=~is_due,
        )
        updates_df = updates_df.withColumn("waits", lit(True))
        with precomputed(
            self.state.plus(updates_df, batch_id)
            .groupBy(*WINDOW_KEY)
            .agg(*agg_exprs, *flag_cols)
        ) as windows_df:
            open_df = windows_df.filter("not closes").select(*updates_df.columns)
            writes = [partial(sink, windows_df, batch_id) for sink in sinks]
            run_writes_concurrently(
                windows_df.sparkSession,
                partial(self.state.save, open_df, batch_id),
                *writes
            )

    def close_all(self) -> DataFrame | None:
        """Close and return the windows remaining at the end of the input, or None if no batch has run."""
        remaining_df = self.state.latest()
        if remaining_df is None:
            return None
        if not self._ended.exists():
            self._ended.write_text(
                "All windows were closed, so this job takes no more records.\n"
            )
        return remaining_df.withColumns(
            {"changed": lit(False), "fires": col("waits"), "closes": lit(True)}
        )
