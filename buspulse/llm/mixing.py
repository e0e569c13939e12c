"""Mix sources to target weights using weighted fair queueing."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
    zeroifnull,
)

from buspulse.llm.corpus import (
    input_columns,
    pack_inputs,
    read_documents,
    text_or_empty,
    unpack_inputs,
)
from buspulse.llm.expressions import words
from buspulse.llm.ranges import with_position
from buspulse.operators.rows import alias_columns
from buspulse.sources.folders import materialize

MAX_EPOCHS = 3

# Null-safe join and sort key for a source: two non-null columns that sort the null source last.
_SOURCE_KEY_COLUMNS = ["unnamed", "name"]


@dataclass(frozen=True)
class Mix:
    """The materialized input rows, each source's size and target, and the position of each scheduled row."""

    rows: DataFrame
    sources: DataFrame
    schedule: DataFrame

    def sequence(self) -> DataFrame:
        """Return one row per document occurrence, with its zero-based ``epoch`` and ``position`` in the mix."""
        scheduled_rows = self.schedule.join(
            self.rows.select("row_id", *input_columns(self.rows)), "row_id"
        )
        return unpack_inputs(scheduled_rows, "epoch", "position")

    def usage(self) -> DataFrame:
        """Return each input row with its ``size``, total size ``taken``, and source's ``source_size`` and ``target``."""
        taken_per_row = self.schedule.groupBy("row_id").agg(
            F.sum("size").alias("taken")
        )
        rows = self.rows.join(taken_per_row, "row_id", "left").join(
            self.sources, _SOURCE_KEY_COLUMNS
        )
        return unpack_inputs(
            rows, "size", "source_size", "target", taken=zeroifnull("taken")
        )


def word_count() -> Column:
    return F.size(words(text_or_empty()))


def fair_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    size: Column | None = None,
    seed: int = 0,
) -> Mix:
    """Interleave the sources so that every prefix of the mix follows ``weights`` (``source``, ``weight``).

    Each source queues its documents in shuffled order, repeated ``max_epochs`` times. An entry's virtual
    finish time is its source's cumulative size divided by the source's weight. All entries are range-sorted
    by finish time and truncated at ``budget``, which defaults to the corpus size. An exhausted source's
    share is redistributed to the others by weight. ``size`` defaults to the word count.

    A null source is treated like any other. Sources without a positive weight are excluded, and duplicate
    weight entries are summed. Null and empty texts have size 0 and are never selected; long texts are never
    split. Duplicate rows are queued separately, and ties are broken by the hash of ``doc_id``, so reruns are
    deterministic. Empty input yields an empty mix. Output columns overwrite input columns of the same name.
    """
    if max_epochs < 1:
        raise ValueError(f"max_epochs must be positive, got {max_epochs}")
    size = greatest(word_count() if size is None else size, lit(0)).cast("bigint")
    sort_keys = _source_key() | {
        "lot": xxhash64("doc_id", lit(seed)),
        "row_id": monotonically_increasing_id(),
    }
    rows = materialize(pack_inputs(docs, size=size, **sort_keys))
    queues = materialize(
        with_position(rows.select(*sort_keys, "size"), list(sort_keys), "size")
    )

    weights = (
        weights.filter("weight > 0")
        .groupBy(*alias_columns(**_source_key()))
        .agg(F.sum("weight").alias("weight"))
    )
    sizes = queues.groupBy(*_SOURCE_KEY_COLUMNS).agg(
        *alias_columns(source_size=F.sum("size"), source_start=F.min("size_before"))
    )
    sources = materialize(
        sizes.join(weights, _SOURCE_KEY_COLUMNS, "left").withColumn(
            "weight", zeroifnull("weight") * 1.0
        )
    )
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0

    cumulative_size = (
        col("epoch") * col("source_size")
        + col("size_before")
        - col("source_start")
        + col("size")
    )
    entries = materialize(
        queues.join(sources, _SOURCE_KEY_COLUMNS)
        .filter("size > 0 and weight > 0")
        .withColumn("epoch", explode(F.sequence(lit(0), lit(max_epochs - 1))))
        .select(
            (cumulative_size / col("weight")).alias("finish"),
            "lot",
            "row_id",
            "epoch",
            "size",
        )
    )
    schedule = (
        with_position(entries, ["finish", "lot", "row_id", "epoch"], "size")
        .filter(col("size_before") + col("size") <= budget)
        .select("row_id", "epoch", "size", col("rows_before").alias("position"))
    )
    return Mix(rows, _with_targets(sources, budget, max_epochs), schedule)


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Assign ``weight_cycle`` to the sources round-robin, in code point order with the null source last."""
    sources = materialize(
        docs.select("source").distinct().withColumns(_source_key() | {"one": lit(1)})
    )
    weight_index = (col("rows_before") % len(weight_cycle)).cast("int")
    return with_position(sources, _SOURCE_KEY_COLUMNS, "one").select(
        "source", lit(list(weight_cycle))[weight_index].alias("weight")
    )


def source_mix(spark: SparkSession, tables_path: str) -> DataFrame:
    """Return the word count taken from each document in a corpus-sized mix with round-robin source weights 1, 2, 3."""
    docs = read_documents(spark, tables_path)
    doc_sizes = docs.select("doc_id", "source", word_count().alias("size"))
    usage = fair_mix(
        doc_sizes, assign_round_robin_weights(docs), size=col("size")
    ).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def _source_key() -> dict[str, Column]:
    return {"unnamed": isnull("source"), "name": coalesce("source", lit(""))}


def _with_targets(sources: DataFrame, budget: int, max_epochs: int) -> DataFrame:
    """Add the ``target`` size that each source would reach if documents could be split anywhere.

    Iteratively raises the virtual time at which the budget is spent until no further source is exhausted before it.
    """
    capacity = col("source_size") * max_epochs
    weight = col("weight")
    virtual_time = 0.0
    while True:
        is_exhausted = capacity <= weight * virtual_time
        totals = F.sum(when(is_exhausted, capacity).otherwise(0)), F.sum(
            when(~is_exhausted, weight)
        )
        exhausted_size, active_weight = sources.filter(weight > 0).agg(*totals).first()
        if (
            not active_weight
            or (budget - exhausted_size) / active_weight <= virtual_time
        ):
            return sources.withColumn(
                "target", least(capacity.cast("double"), weight * virtual_time)
            )
        virtual_time = (budget - exhausted_size) / active_weight
