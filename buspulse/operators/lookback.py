"""Trailing-window aggregates at many points in time, computed without a range join."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col

from buspulse.functions.times import floor_to
from buspulse.operators.rows import unpivot_cases


def trailing_aggregates(
    anchors: DataFrame,
    df: DataFrame,
    key: str,
    time_column: str,
    span: int,
    merges: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """For each distinct key and time in ``anchors``, aggregate that key's rows in ``df`` over the trailing ``span``.

    ``df`` must have one row per key and time. ``merges`` maps its other columns to ``sum``, ``min`` or ``max``.

    Time is bucketed into blocks of length ``span``, so each lookback window is a prefix (``head``) of the
    anchor's block plus a suffix (``tail``) of the previous block. Both are running aggregates over a block,
    in opposite directions. The cost is linear, regardless of how much the windows overlap.
    """
    timestamp = col(time_column)
    block = floor_to(col(time_column), span)
    partition_keys = [key, "half", "block"]
    halves = {
        "head": {"block": block, "place": timestamp},
        "tail": {"block": block - span, "place": span - timestamp},
    }
    probes = unpivot_cases(
        anchors.select(key, time_column).distinct(),
        "half",
        halves,
        keep=[key, time_column],
    )
    halves = {
        "head": {"block": block, "place": timestamp},
        "tail": {"block": block, "place": -timestamp},
    }
    matched_rows = unpivot_cases(df, "half", halves, keep=[key, *merges]).join(
        probes, partition_keys, "left_semi"
    )

    running_window = Window.partitionBy(*partition_keys).orderBy("place")
    return (
        probes.unionByName(matched_rows, allowMissingColumns=True)
        .withColumns(
            {
                name: agg_func(name).over(running_window)
                for name, agg_func in merges.items()
            }
        )
        .filter(timestamp.isNotNull())
        .groupBy(key, time_column)
        .agg(*[agg_func(name).alias(name) for name, agg_func in merges.items()])
    )
