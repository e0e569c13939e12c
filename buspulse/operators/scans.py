"""Order-dependent columns for ``SlicedOrder.scan``, and boundary conditions that split rows into runs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count_if,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    when,
)

from buspulse.operators.rows import any_of

ColumnMap = Mapping[str, Column]


class Scan(ABC):
    """A window computation over ordered rows, split into a slice-local phase and a cross-slice phase."""

    @abstractmethod
    def within(self, row_window: WindowSpec) -> Column:
        """Return the partial result computed from the row's own slice."""

    @abstractmethod
    def summary(self, local_value: Column, order: Column) -> ColumnMap:
        """Return the per-slice aggregates needed by the cross-slice phase."""

    @abstractmethod
    def across(self, summary: ColumnMap, slice_window: WindowSpec) -> Column:
        """Return the value carried over from other slices to every row of a slice."""

    def combine(self, local_value: Column, carry_value: Column) -> Column:
        return coalesce(local_value, carry_value)


class _ValueScan(Scan):
    def __init__(self, value: Column | str) -> None:
        self.value = col(value) if isinstance(value, str) else value


class LastBefore(_ValueScan):
    """The last non-null value before the current row."""

    def within(self, row_window: WindowSpec) -> Column:
        return _shift_ignore_nulls("lag", self.value).over(row_window)

    def summary(self, local_value: Column, order: Column) -> ColumnMap:
        return {"last": max_by(self.value, when(self.value.isNotNull(), order))}

    def across(self, summary: ColumnMap, slice_window: WindowSpec) -> Column:
        return _shift_ignore_nulls("lag", summary["last"]).over(slice_window)


class FirstAfter(_ValueScan):
    """The first non-null value after the current row."""

    def within(self, row_window: WindowSpec) -> Column:
        return _shift_ignore_nulls("lead", self.value).over(row_window)

    def summary(self, local_value: Column, order: Column) -> ColumnMap:
        return {"first": min_by(self.value, when(self.value.isNotNull(), order))}

    def across(self, summary: ColumnMap, slice_window: WindowSpec) -> Column:
        return _shift_ignore_nulls("lead", summary["first"]).over(slice_window)


class MaxBefore(_ValueScan):
    """The maximum value over the preceding rows, or null if there is none."""

    def within(self, row_window: WindowSpec) -> Column:
        return F.max(self.value).over(_preceding_frame(row_window))

    def summary(self, local_value: Column, order: Column) -> ColumnMap:
        return {"max": F.max(self.value)}

    def across(self, summary: ColumnMap, slice_window: WindowSpec) -> Column:
        return F.max(summary["max"]).over(_preceding_frame(slice_window))

    def combine(self, local_value: Column, carry_value: Column) -> Column:
        return greatest(local_value, carry_value)


class RunningSum(_ValueScan):
    """The cumulative sum up to and including the current row. The value must not be null."""

    def within(self, row_window: WindowSpec) -> Column:
        return F.sum(self.value).over(cumulative_frame(row_window))

    def summary(self, local_value: Column, order: Column) -> ColumnMap:
        return {"sum": F.sum(self.value)}

    def across(self, summary: ColumnMap, slice_window: WindowSpec) -> Column:
        return F.sum(summary["sum"]).over(_preceding_frame(slice_window))

    def combine(self, local_value: Column, carry_value: Column) -> Column:
        return local_value + coalesce(carry_value, lit(0))


@dataclass(frozen=True)
class Break:
    """A run boundary, defined by a predicate on the ``columns`` of two consecutive rows. Combine with ``|``."""

    columns: tuple[str, ...]
    between: Callable[[ColumnMap, ColumnMap], Column]

    def __or__(self, other: "Break") -> "Break":
        return Break(
            tuple(dict.fromkeys(self.columns + other.columns)),
            lambda prev_row, next_row: self.between(prev_row, next_row)
            | other.between(prev_row, next_row),
        )

    def opens_run(self, row_window: WindowSpec) -> Column:
        """Check whether the row starts a run. False for a slice's first row, which has no previous row to compare."""
        prev_row = {name: lag(name).over(row_window) for name in self.columns}
        return (row_number().over(row_window) > 1) & self.between(
            prev_row, {name: col(name) for name in self.columns}
        )

    def closes_run(self, row_window: WindowSpec) -> Column:
        """Check whether the row ends a run. Undefined for a slice's last row."""
        next_row = {name: lead(name).over(row_window) for name in self.columns}
        return self.between({name: col(name) for name in self.columns}, next_row)


def break_on_change(*columns: str) -> Break:
    """End a run when any of ``columns`` changes, using null-safe equality."""
    return Break(
        columns,
        lambda prev_row, next_row: any_of(
            ~prev_row[name].eqNullSafe(next_row[name]) for name in columns
        ),
    )


def break_on_gap(column: str, max_gap: int) -> Break:
    """End a run when ``column`` increases by more than ``max_gap``."""
    return Break(
        (column,),
        lambda prev_row, next_row: next_row[column] - prev_row[column] > max_gap,
    )


class _RunScan(Scan):
    def __init__(self, breaks: Break) -> None:
        self.breaks = breaks

    def summary(self, local_value: Column, order: Column) -> ColumnMap:
        first_values = {
            f"first_{name}": min_by(name, order) for name in self.breaks.columns
        }
        last_values = {
            f"last_{name}": max_by(name, order) for name in self.breaks.columns
        }
        return {"within": F.max(local_value), **first_values, **last_values}

    def _slice_opens_run(self, summary: ColumnMap, slice_window: WindowSpec) -> Column:
        prev_row = {
            name: lag(summary[f"last_{name}"]).over(slice_window)
            for name in self.breaks.columns
        }
        first_row = {name: summary[f"first_{name}"] for name in self.breaks.columns}
        return (row_number().over(slice_window) == 1) | self.breaks.between(
            prev_row, first_row
        )


class RunNumber(_RunScan):
    """The 1-based index of the run that contains the row."""

    def within(self, row_window: WindowSpec) -> Column:
        return count_if(self.breaks.opens_run(row_window)).over(
            cumulative_frame(row_window)
        )

    def across(self, summary: ColumnMap, slice_window: WindowSpec) -> Column:
        return (
            F.sum(self._runs_opened(summary, slice_window)).over(
                cumulative_frame(slice_window)
            )
            - summary["within"]
        )

    def combine(self, local_value: Column, carry_value: Column) -> Column:
        return local_value + carry_value

    def _runs_opened(self, summary: ColumnMap, slice_window: WindowSpec) -> Column:
        return (
            self._slice_opens_run(summary, slice_window).cast("int") + summary["within"]
        )


class RunCount(RunNumber):
    """The total number of runs for the row's key."""

    def across(self, summary: ColumnMap, slice_window: WindowSpec) -> Column:
        unbounded_frame = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.sum(self._runs_opened(summary, slice_window)).over(unbounded_frame)

    def combine(self, local_value: Column, carry_value: Column) -> Column:
        return carry_value


class RunStart(_RunScan):
    """The value of ``position``, the leading sort column, in the first row of the current run."""

    def __init__(self, position: str, breaks: Break) -> None:
        super().__init__(breaks)
        self.position = col(position)

    def within(self, row_window: WindowSpec) -> Column:
        return F.max(when(self.breaks.opens_run(row_window), self.position)).over(
            cumulative_frame(row_window)
        )

    def summary(self, local_value: Column, order: Column) -> ColumnMap:
        return {**super().summary(local_value, order), "start": F.min(self.position)}

    def across(self, summary: ColumnMap, slice_window: WindowSpec) -> Column:
        run_start = when(self._slice_opens_run(summary, slice_window), summary["start"])
        return greatest(
            F.max(run_start).over(cumulative_frame(slice_window)),
            F.max(summary["within"]).over(_preceding_frame(slice_window)),
        )


def _shift_ignore_nulls(function_name: str, value: Column) -> Column:
    """Call ``lag`` or ``lead`` with offset 1 and ``IGNORE NULLS``, which the Python wrappers do not expose."""
    return call_function(function_name, value, lit(1), lit(None), lit(True))


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
