"""Ordered window operations that stay parallel under key skew.

``Window.partitionBy(key)`` sends all rows of a key to one task. A ``SlicedOrder`` instead range-partitions
each key's rows into slices along the sort order. The window runs within each slice, and only one or two rows
per slice are merged with the key's other slices. The results match those of an unsliced window.

If a key's rows are concentrated in a few slices, set ``spark.buspulse.sliceDivisor`` to split every slice
by that factor. The setting does not affect results.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    inline,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    when,
    zeroifnull,
)

from buspulse.operators.rows import alias_columns
from buspulse.operators.scans import Break, Scan, cumulative_frame

SLICE_DIVISOR_SETTING = "spark.buspulse.sliceDivisor"

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class SlicedOrder:
    """A total ordering of the rows of each key, range-partitioned into slices.

    The ``keys`` and ``order`` columns must not contain nulls. The first order column, the *position*, must be
    numeric, and each slice covers a range of ``slice_width`` on it. Narrower slices spread a hot key over more
    tasks, at the cost of more per-slice summaries.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    slice_width: float

    @property
    def position(self) -> str:
        return self.order[0]

    def per(self, *extra_keys: str) -> "SlicedOrder":
        """Return the same ordering, additionally partitioned by ``extra_keys``."""
        return replace(self, keys=self.keys + extra_keys)

    def slice_at(self, rows: DataFrame, position: str) -> Column:
        """Return the slice index for a column of ``rows``. ``runs`` reuses a partitioning by keys and slice."""
        return _slice_index(col(position), self._width(rows))

    def with_previous(self, rows: DataFrame, *columns: str, within: int) -> DataFrame:
        """Add ``previous_<column>`` for ``columns`` and for the position.

        Values come from the preceding row if it is at most ``within`` earlier, and are null otherwise.
        Rows at the end of each slice are replicated into the next one, which avoids summaries and a join.
        """
        return self._with_neighbour(rows, columns, within, "previous", lag=1)

    def with_next(self, rows: DataFrame, *columns: str, within: int) -> DataFrame:
        """Like ``with_previous``, but add ``next_<column>`` from the following row."""
        return self._with_neighbour(rows, columns, within, "next", lag=-1)

    def scan(self, rows: DataFrame, **columns: Scan) -> DataFrame:
        """Add the scan ``columns``, which may use unbounded window frames. The rows are shuffled only once."""
        cross_slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        sort_key = struct(*self.order) if len(self.order) > 1 else col(self.position)
        within_exprs = {}
        summary_exprs = {}
        across_exprs = {}
        output_exprs = {}
        for name, scan in columns.items():
            within_name = f"_within_{name}"
            across_name = f"_across_{name}"
            partial_aggs = scan.summary(col(within_name), sort_key)
            within_exprs[within_name] = scan.within(self._in_slice())
            summary_exprs |= {
                f"_{name}_{field}": aggregate
                for field, aggregate in partial_aggs.items()
            }
            across_exprs[across_name] = scan.across(
                {field: col(f"_{name}_{field}") for field in partial_aggs},
                cross_slice_window,
            )
            output_exprs[name] = scan.combine(col(within_name), col(across_name))

        slice_keys = [*self.keys, _SLICE_COLUMN]
        local_scans = self._shuffled_once(rows).withColumns(within_exprs)
        carry_over = (
            local_scans.groupBy(*slice_keys)
            .agg(*alias_columns(**summary_exprs))
            .select(*slice_keys, *alias_columns(**across_exprs))
        )
        # The rows are already partitioned and sorted by slice, so a sort-merge join avoids another shuffle.
        return local_scans.join(carry_over.hint("merge"), slice_keys).select(
            *rows.columns, *alias_columns(**output_exprs)
        )

    def runs(
        self,
        rows: DataFrame,
        breaks: Break,
        min_length: int = 1,
        **merges: Callable[[str], Column],
    ) -> DataFrame:
        """Return one row per run of at least ``min_length`` consecutive rows (gaps and islands).

        The result has the keys, the columns whose change ends a run, the ``length``, and three positions:
        ``first``, ``last`` and ``next``, the start of the following run. ``merges`` maps additional
        columns to ``sum``, ``min`` or ``max``.

        Each slice is aggregated into partial runs. Only the first and last of them can cross a slice
        boundary, so only those are merged across slices.
        """
        group_columns = [name for name in breaks.columns if name != self.position]
        aggregates = alias_columns(
            first=F.min("first"),
            last=F.max("last"),
            length=F.sum("length"),
            next=max_by("next", "last"),
        )
        aggregates += [agg_func(name).alias(name) for name, agg_func in merges.items()]
        at_slice_boundary = (col("_piece") == 0) | col("next").isNull()
        meets_min_length = col("length") >= min_length

        partial_runs = (
            self._with_piece(rows, breaks, keep_singles=min_length == 1)
            .groupBy(*self.keys, _SLICE_COLUMN, "_piece", *group_columns)
            .agg(*aggregates)
            .filter(at_slice_boundary | meets_min_length)
            .withColumn(_SLICE_COLUMN, when(~at_slice_boundary, col(_SLICE_COLUMN)))
        )
        return (
            self._with_run(partial_runs, breaks)
            .groupBy(*self.keys, _SLICE_COLUMN, "_run", *group_columns)
            .agg(*aggregates)
            .filter(meets_min_length)
            .drop(_SLICE_COLUMN, "_run")
        )

    def _with_piece(
        self, rows: DataFrame, breaks: Break, keep_singles: bool
    ) -> DataFrame:
        """Initialize each row as a run of length 1, and number each slice's partial runs from 0 in ``_piece``."""
        slice_window = self._in_slice()
        position = col(self.position)
        is_run_start = breaks.opens_run(slice_window)
        next_position = lead(position).over(slice_window)
        columns = {
            "first": position,
            "last": position,
            "length": lit(1),
            "next": next_position,
        }
        columns["_piece"] = count_if(is_run_start).over(cumulative_frame(slice_window))
        columns["_is_single"] = (
            is_run_start & next_position.isNotNull() & breaks.closes_run(slice_window)
        )
        annotated = self._with_slice(rows).withColumns(columns)
        return annotated if keep_singles else annotated.filter("not _is_single")

    def _with_run(self, partial_runs: DataFrame, breaks: Break) -> DataFrame:
        """Assign a slice's first partial run the same ``_run`` as the previous one, unless a break separates them."""
        run_window = Window.partitionBy(*self.keys, _SLICE_COLUMN).orderBy(
            "first", "_piece"
        )
        previous = {
            name: F.lag("last" if name == self.position else name).over(run_window)
            for name in breaks.columns
        }
        current = {
            name: col("first" if name == self.position else name)
            for name in breaks.columns
        }
        is_run_start = (col("_piece") > 0) | breaks.between(previous, current)
        next_position = coalesce("next", lead("first").over(run_window))
        return partial_runs.withColumns(
            {
                "_run": count_if(is_run_start).over(cumulative_frame(run_window)),
                "next": next_position,
            }
        )

    def _with_neighbour(
        self, rows: DataFrame, columns: tuple, within: int, prefix: str, lag: int
    ) -> DataFrame:
        slice_window = self._in_slice()
        position = col(self.position)
        is_in_range = (
            F.abs(position - F.lag(position, lag).over(slice_window)) <= within
        )
        neighbour_columns = {
            f"{prefix}_{name}": when(is_in_range, F.lag(name, lag).over(slice_window))
            for name in (self.position, *columns)
        }
        # Slices are at least as wide as ``within``, so each row is replicated at most once.
        width = max(self._width(rows), within)
        source_slice = _slice_index(position, width)
        target_slices = sequence(
            source_slice, _slice_index(position + lag * within, width)
        )
        replicated = rows.withColumn(_SLICE_COLUMN, explode(target_slices))
        return (
            replicated.withColumns(neighbour_columns)
            .filter(col(_SLICE_COLUMN) == source_slice)
            .drop(_SLICE_COLUMN)
        )

    def _shuffled_once(self, rows: DataFrame) -> DataFrame:
        """Repartition by keys and slice, then add a generator that blocks column pruning and predicate pushdown.

        This lets every downstream branch of the plan reuse the same shuffle.
        """
        non_key_columns = [name for name in rows.columns if name not in self.keys]
        shuffled = self._with_slice(rows).repartition(*self.keys, _SLICE_COLUMN)
        return shuffled.select(
            *self.keys, _SLICE_COLUMN, inline(array(struct(*non_key_columns)))
        )

    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _SLICE_COLUMN).orderBy(*self.order)

    def _with_slice(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            _SLICE_COLUMN, _slice_index(col(self.position), self._width(rows))
        )

    def _width(self, rows: DataFrame) -> float:
        divisor = float(rows.sparkSession.conf.get(SLICE_DIVISOR_SETTING, "1"))
        if not divisor > 0:
            raise ValueError(f"{SLICE_DIVISOR_SETTING} must be positive, got {divisor}")
        return self.slice_width / divisor


def _slice_index(position: Column, width: float) -> Column:
    # Make the index non-nullable; otherwise a join on it would add a null filter to only one side.
    return zeroifnull(floor(position / width))
