"""Find frequent items in bounded memory with a Misra-Gries summary, merged batch by batch.

See Agarwal et al., "Mergeable Summaries" (2012). A summary has the columns ``item``, ``weight`` and
``total``. A weight underestimates the item's true count by at most ``total / (num_counters + 1)``, regardless
of input order and batching. A sentinel row with a null item preserves the total when no counters remain.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from buspulse.schemas import LONG, STRING, struct_of
from buspulse.sources.tables import create_local_dataframe

SUMMARY_SCHEMA = struct_of(item=STRING, weight=LONG, total=LONG)


def add_to_summary(
    summary: DataFrame, counts: DataFrame, num_counters: int
) -> DataFrame:
    """Merge exact ``counts`` (``item``, ``weight``) into a summary. Collects at most ``num_counters`` + 1 rows."""
    totals = summary.agg(F.max("total").alias("weight")).unionByName(
        counts.select("weight")
    )
    total = totals.agg(F.sum("weight")).first()[0] or 0
    merged = summary.drop("total").filter("item is not null").unionByName(counts)
    top_items = (
        merged.groupBy("item")
        .agg(F.sum("weight").alias("weight"))
        .orderBy(desc("weight"))
        .take(num_counters + 1)
    )
    cutoff = top_items[num_counters].weight if len(top_items) > num_counters else 0
    counter_rows = [
        (item, weight - cutoff, total) for item, weight in top_items if weight > cutoff
    ]
    return create_local_dataframe(
        summary.sparkSession, [(None, 0, total), *counter_rows], SUMMARY_SCHEMA
    )


def get_frequent_items(
    summary: DataFrame, num_counters: int, share: float
) -> DataFrame:
    """Return all items that may account for at least ``share`` of the total.

    False positives are possible, but every returned item has a share of at least ``share - 1 / (num_counters + 1)``.
    """
    return summary.filter(
        col("item").isNotNull()
        & (col("weight") >= col("total") * (share - 1 / (num_counters + 1)))
    )
