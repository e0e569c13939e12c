"""Group near-duplicate documents using SuperMinHash LSH bands and exact comparison of shingle sets."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    count,
    explode,
    expr,
    inline,
    monotonically_increasing_id,
    size,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType
from xxhash import xxh3_128_digest

from buspulse.llm.batches import map_texts
from buspulse.llm.corpus import pack_inputs, read_documents, unpack_inputs
from buspulse.llm.set_join import is_similar, find_cross_component_links
from buspulse.llm.signatures import band_keys, shingle_set, super_min_hash
from buspulse.operators.graph import connected_components, relabel
from buspulse.operators.rows import (
    with_optimizer_barrier,
    join_group_aggregates,
    alias_columns,
)
from buspulse.schemas import LONG, struct_of
from buspulse.sources.folders import materialize, create_work_folder

_SKETCH_SCHEMA = struct_of(
    n_shingles=LONG, digest=BinaryType(), buckets=ArrayType(LONG)
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling, similarity threshold and LSH settings for near-duplicate detection.

    Texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``percent``. Words are split on ASCII whitespace, and only A to Z are lowercased. With the default bands,
    the false negative rate is three in a million for a pair at the threshold, and one in a trillion at 90%.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_slots: int = 5

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.percent, self.bands, self.band_slots) < 1
            or self.percent > 100
        ):
            raise ValueError(
                f"all settings must be positive and percent at most 100, got {self}"
            )

    def sketch(self) -> Column:
        """Return the size and 128-bit digest of the text's shingle set, and its LSH bucket in each band."""

        def compute_sketches(texts: list[str]) -> list[tuple]:
            shingle_sets = [shingle_set(text, self.shingle_words) for text in texts]
            buckets = band_keys(
                super_min_hash(shingle_sets, self.bands * self.band_slots), self.bands
            )
            return [
                (len(shingles), xxh3_128_digest(shingles.tobytes()), keys)
                for shingles, keys in zip(shingle_sets, buckets)
            ]

        return map_texts(compute_sketches, _SKETCH_SCHEMA)

    def shingles(self) -> Column:
        return map_texts(
            lambda texts: [
                shingle_set(text, self.shingle_words).view(np.int64) for text in texts
            ],
            ArrayType(LONG),
        )


def find_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (its component's minimum id) and ``kept``.

    Identical shingle sets are deduplicated first. Each bucket member is then verified only against the bucket's
    minimum id, so the cost is linear rather than quadratic in bucket size. Buckets that still span several
    components go through an exact similarity join. As a result, bucket sizes are never capped, and every link is
    verified on the complete shingle sets of untruncated texts.

    Null texts and texts without words match nothing. A row with a null id also matches nothing and is kept with a
    null component. Rows that share an id are treated as one document with several texts, and all get its
    component. Other columns are neither read nor returned. Empty input yields empty output.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    with create_work_folder(docs.sparkSession).scratch() as scratch:
        sketches = materialize(
            texts.select("doc_id", inline(array(config.sketch()))), scratch
        )
        valid_sketches = sketches.filter("doc_id is not null and n_shingles > 0")
        representatives = materialize(
            valid_sketches.groupBy("digest", "buckets").agg(
                F.min("doc_id").alias("node")
            ),
            scratch,
        )
        members = materialize(_get_bucket_members(representatives), scratch)
        # The candidate ids are only known at this point, and a large corpus has too many of them to broadcast.
        candidate_ids = (
            members.select(col("node").alias("doc_id")).distinct().hint("shuffle_hash")
        )
        shingle_sets = texts.join(candidate_ids, "doc_id", "left_semi").select(
            "doc_id", config.shingles()
        )
        shingle_sets = materialize(
            shingle_sets.toDF("node", "shingles").distinct(), scratch
        ).filter(size("shingles") > 0)

        exact_links = valid_sketches.join(representatives, "digest").selectExpr(
            "doc_id as source", "node as target"
        )
        components = connected_components(
            exact_links.unionByName(
                _link_to_bucket_leaders(members, shingle_sets, config.percent)
            )
        )
        unresolved_sets = materialize(
            _get_unresolved_sets(members, components, shingle_sets), scratch
        )
        component_merges = connected_components(
            find_cross_component_links(unresolved_sets, config.percent, scratch)
        )

        groups = sketches.selectExpr("doc_id", "n_shingles", "doc_id as component_id")
        groups = relabel(
            relabel(groups, "component_id", components),
            "component_id",
            component_merges,
        )
        return materialize(groups.withColumn("kept", expr("doc_id <=> component_id")))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each group, with all its columns. Ties go to the lowest text hash."""
    rows = pack_inputs(docs, doc_id=col("doc_id"), lot=xxhash64("text"))
    kept_ids = (
        find_duplicate_groups(docs, config).filter("kept").select("doc_id").distinct()
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("lot"))
    first_per_id = rows.withColumn("turn", row_number).filter("turn = 1")
    return unpack_inputs(first_per_id.join(kept_ids, "doc_id", "left_semi")).union(
        docs.filter("doc_id is null")
    )


def near_duplicate_groups(spark: SparkSession, tables_path: str) -> DataFrame:
    """Return the near-duplicate group of every document, using four-word shingles."""
    return find_duplicate_groups(
        read_documents(spark, tables_path), SimilarityConfig(shingle_words=4)
    )


def _get_bucket_members(representatives: DataFrame) -> DataFrame:
    """Return each ``node`` and ``bucket`` in buckets with several members, plus the bucket's ``leader`` and ``size``."""
    entries = representatives.select("node", explode("buckets").alias("bucket"))
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(*alias_columns(leader=F.min("node"), size=count("*")))
        .filter("size > 1")
    )
    return join_group_aggregates(entries, shared_buckets, "bucket")


def _link_to_bucket_leaders(
    members: DataFrame, shingle_sets: DataFrame, threshold_percent: int
) -> DataFrame:
    pairs = (
        members.filter("node != leader")
        .selectExpr("node as source", "leader as target")
        .distinct()
    )
    pairs_with_sets = pairs.join(shingle_sets.toDF("source", "own"), "source").join(
        shingle_sets.toDF("target", "leading"), "target"
    )
    intersection_size = size(array_intersect("own", "leading")).cast("bigint")
    size_cols = alias_columns(
        common=with_optimizer_barrier(intersection_size),
        both=size("own").cast("bigint") + size("leading"),
    )
    verified = pairs_with_sets.select("source", "target", *size_cols).filter(
        is_similar(col("common"), col("both"), threshold_percent)
    )
    return verified.select("source", "target")


def _get_unresolved_sets(
    members: DataFrame, components: DataFrame, shingle_sets: DataFrame
) -> DataFrame:
    """Return the shingle sets in buckets that span several components, skipping two-member buckets (already compared)."""
    labelled = relabel(
        members.filter("size > 2").withColumn("component", col("node")),
        "component",
        components,
    )
    is_split = (F.min("component") < F.max("component")).alias("is_split")
    split_buckets = labelled.groupBy("bucket").agg(is_split).filter("is_split")
    nodes = (
        join_group_aggregates(labelled, split_buckets, "bucket")
        .select("node", "component")
        .distinct()
    )
    component_sizes = nodes.groupBy("component").agg(count("*").alias("component_size"))
    nodes_with_sizes = join_group_aggregates(nodes, component_sizes, "component")
    return nodes_with_sizes.join(shingle_sets, "node").withColumn(
        "row_id", monotonically_increasing_id()
    )
