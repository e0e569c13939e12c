"""Exact top-k inner product search, using an index that keys vectors by nearest pivot and distance to it."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from buspulse.functions.lookup import json_literal
from buspulse.llm.annuli import (
    NO_SCORE,
    Annuli,
    as_matrix,
    pairwise_distances,
    search_segment,
)
from buspulse.llm.corpus import read_embeddings
from buspulse.llm.expressions import total
from buspulse.llm.ranges import with_position
from buspulse.operators.rows import bounded_sample, alias_columns
from buspulse.sources.folders import materialize

_SAMPLES_PER_PIVOT = 64
_LLOYD_PASSES = 8
_BLOCKS_PER_LANE = 16
_LANES_PER_TASK = 4
_HITS_SCHEMA = "query_no bigint, query_id bigint, vec_id bigint, score bigint"


def quantize_embeddings(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Return ``vec_id`` and the integer ``vector`` floor(scale * x) for each ``embedding``.

    Drops rows with a null id or vector, vectors with a null or non-finite component, and vectors whose scaled
    norm is at least 2^31, since their inner products could overflow 64 bits.
    """
    scaled = transform("embedding", lambda component: component.cast("double") * scale)
    is_valid = col("vec_id").isNotNull() & (
        total(transform(scaled, lambda x: x * x), "double") < 2.0**62
    )
    vector = transform(scaled, lambda component: floor(component))
    return embeddings.filter(is_valid).select(
        col("vec_id").cast("bigint"), vector.alias("vector")
    )


@dataclass(frozen=True)
class PivotIndex:
    """Vectors sorted by pivot and distance, and split into materialized ``segments`` of equal size.

    ``shells`` holds the distance and norm bounds of each pivot's vectors, and ``spans`` its first and last segment.
    """

    pivots: np.ndarray
    shells: Annuli
    spans: np.ndarray
    segments: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, max_sample: int = 16_384, segment_values: int = 2**19
    ) -> "PivotIndex":
        """Index the output of ``quantize_embeddings``, fitting k-means pivots on at most ``max_sample`` rows.

        A segment holds ``segment_values`` components, so a skewed pivot or a heavily duplicated vector spans
        multiple segments.
        """
        vectors = materialize(
            vectors.select(
                "vec_id", "vector", monotonically_increasing_id().alias("row_id")
            )
        )
        dim = vectors.agg(F.max(size("vector"))).first()[0] or 1
        sample = (
            bounded_sample(vectors, xxhash64("row_id"), max_sample)
            .toArrow()["vector"]
            .combine_chunks()
        )
        pivots = _k_means(as_matrix(sample, dim))

        keyed = materialize(
            vectors.select("*", inline(array(_pivot_key(pivots))), lit(1).alias("one"))
        )
        pivot_stats = keyed.groupBy("pivot").agg(
            F.min("distance"), F.max("distance"), F.max("norm"), count("*")
        )
        pivot_ids, min_dist, max_dist, max_norm, counts = (
            np.array(sorted(pivot_stats.collect())).reshape(-1, 5).T
        )
        segment_rows = max(segment_values // dim, 1)
        spans = (
            np.stack(
                [np.cumsum(counts) - counts, np.cumsum(counts) - 1], axis=1
            ).astype(int)
            // segment_rows
        )

        positioned = with_position(keyed, ["pivot", "distance", "row_id"], "one")
        positioned = positioned.withColumn(
            "segment", floor(col("rows_before") / segment_rows)
        )
        entries = sort_array(
            collect_list(struct("pivot", "distance", "vec_id", "vector"))
        ).alias("entries")
        # A reader decodes all segments in a file at once, so keep the number of segments per file small.
        num_files = int(spans.max(initial=0)) + 1
        segments = materialize(
            positioned.repartition(num_files, "segment").groupBy("segment").agg(entries)
        )
        return cls(
            pivots,
            Annuli(pivots[pivot_ids.astype(int)], min_dist, max_dist, max_norm),
            spans,
            segments,
        )

    def search(
        self, queries: DataFrame, k: int = 20, block_rows: int = 1_024
    ) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` inner products.

        ``queries`` must come from ``quantize_embeddings``. Each query first probes one segment of its nearest
        pivot. The k-th score found there is a lower bound, and the second pass probes only segments whose upper
        bound reaches it. Queries are processed in blocks of at most ``block_rows``. The result is exact.

        Rows with the query's own id are excluded; if fewer than ``k`` candidates remain, all are returned. Ties
        are broken by the smaller id. Duplicate rows count separately, both as candidates and as queries. Shorter
        vectors are zero-padded. Empty queries or an empty index yield an empty result. No other column is read.
        """
        if k < 1:
            raise ValueError(f"k must be positive, got {k}")
        columns = alias_columns(
            query_no=monotonically_increasing_id(),
            query_id=col("vec_id"),
            vector=col("vector"),
        )
        queries = materialize(queries.select(*columns))
        if not len(self.spans):
            return _top_k_hits(
                queries.sparkSession.createDataFrame([], _HITS_SCHEMA), k
            ).drop("query_no")
        span = json_literal(self.spans.tolist(), "array<array<bigint>>")[
            _pivot_key(self.shells.centres).pivot
        ]
        initial_segment = span[0] + pmod(
            xxhash64("query_no", "query_id"), span[1] - span[0] + 1
        )
        queries = materialize(queries.withColumn("home", initial_segment))

        initial_probes = queries.withColumns(
            {"segment": col("home"), "floor": lit(NO_SCORE)}
        )
        initial_hits = materialize(self._visit(initial_probes, k, block_rows))
        min_scores = initial_hits.groupBy("query_no").agg(
            when(count("*") == k, F.min("score")).alias("floor")
        )
        bounded = queries.join(min_scores, "query_no", "left").withColumn(
            "floor", coalesce("floor", lit(NO_SCORE))
        )
        routed = materialize(bounded.withColumn("in_reach", self._segments_in_reach()))
        extra_probes = routed.withColumn("segment", explode("in_reach")).filter(
            "segment != home"
        )
        return _top_k_hits(
            initial_hits.unionByName(self._visit(extra_probes, k, block_rows)), k
        ).drop("query_no")

    def _segments_in_reach(self) -> Column:
        shells = self.shells

        def find_candidate_shells(vectors: pa.Array, min_scores: pa.Array) -> pa.Array:
            upper_bounds = shells.best_possible(
                as_matrix(vectors, shells.centres.shape[1])
            )
            return pa.array(
                map(np.flatnonzero, upper_bounds >= min_scores.to_numpy()[:, None]),
                pa.list_(pa.int64()),
            )

        spans = json_literal(self.spans.tolist(), "array<array<bigint>>")
        shell_ids = arrow_udf(find_candidate_shells, "array<bigint>")("vector", "floor")
        return array_distinct(
            flatten(transform(shell_ids, lambda i: sequence(spans[i][0], spans[i][1])))
        )

    def _visit(self, probes: DataFrame, k: int, block_rows: int) -> DataFrame:
        """Search each ``segment`` for the queries routed to it. Only one count per segment is collected.

        A segment's queries are salted into buckets (``lane``) of bounded size, and each bucket is sorted after
        one replica of the segment. A join is avoided because the planner estimates the exploded probes to be as
        small as the queries and broadcasts them.
        """
        pivots = self.pivots

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                header_rows = np.flatnonzero(batch["entries"].is_valid()).tolist()
                for header_row, end in pairwise([-1, *header_rows, len(batch)]):
                    if header_row >= 0:
                        entries = batch["entries"][header_row].values
                    for start in range(header_row + 1, end, block_rows):
                        yield search_segment(
                            entries,
                            batch["query"][start : min(start + block_rows, end)],
                            pivots,
                            k,
                        )

        lane_counts = [0] * (self.spans.max() + 1)
        for segment, num_queries in probes.groupBy("segment").count().collect():
            lane_counts[segment] = math.ceil(
                num_queries / (_BLOCKS_PER_LANE * block_rows)
            )
        num_lanes = json_literal(lane_counts, "array<bigint>")[col("segment")]
        replicas = self.segments.filter(num_lanes > 0).withColumn(
            "lane", explode(sequence(lit(0), num_lanes - 1))
        )
        query = struct("query_no", "query_id", "vector", "floor")
        salted = probes.select(
            "segment",
            *alias_columns(lane=pmod(xxhash64("query_no"), num_lanes), query=query),
        )
        # A lane costs far more than its byte size suggests, so set the partition count explicitly to prevent coalescing.
        shuffle_partitions = int(
            probes.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return (
            replicas.unionByName(salted, allowMissingColumns=True)
            .repartition(
                max(shuffle_partitions, sum(lane_counts) // _LANES_PER_TASK),
                "segment",
                "lane",
            )
            .sortWithinPartitions("segment", "lane", col("entries").isNull())
            .mapInArrow(search_partition, _HITS_SCHEMA)
        )


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 20 neighbours of every 20th embedding, by inner product after quantization."""
    vectors = quantize_embeddings(read_embeddings(spark, tables))
    return PivotIndex.build(vectors).search(vectors.filter(col("vec_id") % 20 == 0))


def _k_means(sample: np.ndarray) -> np.ndarray:
    """Fit k-means centroids to a randomly ordered sample. Return the origin if the sample is empty."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    centroids = np.unique(sample[::_SAMPLES_PER_PIVOT], axis=0).astype(np.float64)
    for _ in range(_LLOYD_PASSES):
        labels = pairwise_distances(sample, centroids).argmin(axis=1)
        centroids = np.array(
            [sample[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return centroids


def _pivot_key(pivots: np.ndarray) -> Column:
    """Return a struct of the ``vector`` column's nearest ``pivot``, ``distance`` to that pivot, and ``norm``."""

    def compute_keys(vectors: pa.Array) -> pa.Array:
        points = as_matrix(vectors, pivots.shape[1])
        nearest = pairwise_distances(points, pivots).argmin(axis=1)
        norms = [
            np.linalg.norm(offsets, axis=1)
            for offsets in (points - pivots[nearest], points)
        ]
        return pa.StructArray.from_arrays(
            [nearest, *norms], ["pivot", "distance", "norm"]
        )

    return arrow_udf(compute_keys, "pivot bigint, distance double, norm double")(
        "vector"
    )


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_no").orderBy(desc("score"), "vec_id")
    )
    return hits.select(
        "query_no", "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)
