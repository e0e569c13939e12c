"""Test how a batch of sliding windows is partitioned across tasks."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from buspulse.operators import windows


@pytest.mark.parametrize("keys", [100, 800])
def test_windows_per_task_stay_bounded_as_input_grows(spark, monkeypatch, keys):
    monkeypatch.setitem(vars(windows), "_ROWS_PER_TASK", 1_000)
    input_df = spark.range(50 * keys).selectExpr(
        "id div 50 as key", "2 * (id % 50) as time", "1L as n"
    )
    windows_df = windows.SlidingWindows(size_ms=6, slide_ms=2).aggregate(
        input_df, "key", "time", [F.sum("n").alias("n")]
    )

    task_stats = (
        windows_df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .agg(count("*"), F.sum("n"))
        .collect()
    )
    _, window_counts, record_counts = zip(*task_stats)
    assert (sum(window_counts), sum(record_counts)) == (52 * keys, 150 * keys)
    assert max(window_counts) < 2_000
