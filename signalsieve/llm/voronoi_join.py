"""Set similarity join on Spark that partitions regions around pivots until each fits in a task.

A region that fits is split further within its task. A larger one is split by multiple tasks that
share its pivots, and its subregions are materialized. A dense cluster of near-duplicates can't be
split because it falls entirely within one window. It is hashed into buckets (strips) that are
joined pairwise. When only connectivity is needed, a pair of buckets is skipped if all their sets
are already connected to the pivot.
"""

from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalsieve.llm import corpus, ragged
from signalsieve.llm.components import EDGE_SCHEMA, build_star_edges
from signalsieve.llm.jaccard_space import (
    SAMPLE_SIZE,
    MAX_USEFUL_SPLIT_RATIO,
    JaccardSpace,
    Sets,
)
from signalsieve.llm.words import combine_hashes
from signalsieve.operators.joins import join_lookup

# A set's load is its size plus this fixed overhead, which also bounds the number of sets per task.
SET_LOAD = 1024
TASK_LOAD = 1 << 20
PAIR_SCHEMA = "left_id bigint, right_id bigint, intersection bigint, union bigint"
MEMBER_SCHEMA = (
    "region bigint, doc_id bigint, load bigint, shingles binary, hub bigint, "
    "parent bigint, parent_load bigint"
)


def join_regions(
    members: DataFrame, space: JaccardSpace, all_pairs: bool, task_load: int = TASK_LOAD
) -> DataFrame:
    """Join similar rows within each ``region``, given ``doc_id``, ``n_shingles`` and ``shingles``.

    With ``all_pairs``, the result follows :data:`PAIR_SCHEMA` and may contain duplicate pairs.
    Otherwise it contains only enough edges to produce the same connected components.
    """
    null_bigint = F.lit(None).cast("bigint")
    members = members.withColumn("load", F.col("n_shingles") + SET_LOAD).withColumns(
        dict.fromkeys(["hub", "parent", "parent_load"], null_bigint)
    )
    leaf_dfs, hub_edges = [], []
    while True:
        oversized = corpus.stored(
            _find_oversized_regions(members, task_load), "regions"
        )
        crowded_flags = {
            row.crowded for row in oversized.select("crowded").distinct().collect()
        }
        with_stats = join_lookup(members, oversized, ["region"], "doc_id", "left")
        leaf_dfs.append(with_stats.filter("crowded IS NULL"))
        if True in crowded_flags:
            leaf_dfs.append(_assign_strip_pairs(with_stats.filter("crowded")))
        if False not in crowded_flags:
            break
        members = corpus.stored(
            _split_regions(with_stats.filter("NOT crowded"), space, all_pairs),
            "members",
        )
        hub_edges.append(members.filter("hub IS NOT NULL").select("doc_id", "hub"))

    def join_shard(shard: pa.Table) -> pa.Table:
        return _join_shard(shard, space, all_pairs)

    columns = ["region", "doc_id", "load", "shingles", "hub"]
    leaves = reduce(DataFrame.union, (df.select(*columns) for df in leaf_dfs))
    n_shards = corpus.compute_shard_count(
        leaves, leaves.agg(F.sum("load")).first()[0] or 0, task_load
    )
    by_shard = leaves.withColumn("shard", corpus.shard_id(n_shards, "region")).groupBy(
        "shard"
    )
    if all_pairs:
        return by_shard.applyInArrow(join_shard, PAIR_SCHEMA)
    return reduce(
        DataFrame.union, hub_edges, by_shard.applyInArrow(join_shard, EDGE_SCHEMA)
    )


def _find_oversized_regions(members: DataFrame, task_load: int) -> DataFrame:
    """Return regions too large for a task, flagged ``crowded`` if the parent split was ineffective."""

    def count_strips(condition: Column) -> Column:
        load = F.sum(F.when(condition, F.col("load")).otherwise(0))
        return F.least(F.ceil(2 * load / task_load), F.count_if(condition)).cast("int")

    regions = members.groupBy("region", "parent", "parent_load").agg(
        F.count("*").alias("sets"),
        F.sum("load").alias("region_load"),
        count_strips(F.col("hub").isNull()).alias("loose_strips"),
        count_strips(F.col("hub").isNotNull()).alias("hub_strips"),
    )
    oversized = regions.filter((F.col("region_load") > task_load) & (F.col("sets") > 2))
    sibling_window = Window.partitionBy(F.coalesce("parent", "region"))
    remaining_pair_ratio = F.sum(
        (F.col("region_load") / F.col("parent_load")) ** 2
    ).over(sibling_window)
    is_crowded = F.coalesce(remaining_pair_ratio > MAX_USEFUL_SPLIT_RATIO, F.lit(False))
    return oversized.withColumn("crowded", is_crowded).drop("parent", "parent_load")


def _assign_strip_pairs(members: DataFrame) -> DataFrame:
    """Create a region for each pair of strips where at least one is not connected to the pivot."""
    n_unconnected = F.col("loose_strips")
    n_connected = F.col("hub_strips")
    has_hub = F.col("hub").isNotNull()
    strip_id = F.when(
        has_hub, n_unconnected + corpus.shard_id(n_connected, "doc_id", "region")
    ).otherwise(corpus.shard_id(n_unconnected, "doc_id", "region"))
    partner_ids = F.sequence(
        F.lit(0), n_unconnected + F.when(has_hub, 0).otherwise(n_connected) - 1
    )
    paired = members.filter(n_unconnected > 0).withColumn(
        "partner", F.explode(partner_ids)
    )
    pair_key = F.least(strip_id, "partner"), F.greatest(strip_id, "partner")
    return paired.withColumn("region", F.xxhash64("region", *pair_key))


def _split_regions(
    members: DataFrame, space: JaccardSpace, all_pairs: bool
) -> DataFrame:
    """Apply one level of Voronoi partitioning. A set's ``hub`` is its region's pivot, if connected."""
    n_strips = F.col("loose_strips") + F.col("hub_strips")
    sample_hash = F.xxhash64("doc_id", "region")
    sample = (
        members.filter(F.pmod(sample_hash, F.col("sets")) < 8 * SAMPLE_SIZE)
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("region").orderBy(sample_hash)),
        )
        .filter(F.col("place") <= SAMPLE_SIZE)
        .withColumn("strip", F.explode(F.sequence(F.lit(0), n_strips - 1)))
        .selectExpr(
            "region AS home", "strip AS part", "doc_id AS id", "shingles AS elements"
        )
    )

    def split_strip(strip: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("id")
        membership, pivots, connected = space.split(
            _decode_sets(candidates["elements"]), _decode_sets(strip["shingles"])
        )
        child, row = np.nonzero(membership)
        has_hub = np.vstack([connected, np.zeros(len(strip), bool)])[child, row] & (
            not all_pairs
        )
        hub_ids = np.append(candidates["id"].to_numpy()[pivots], 0)
        parent = strip["region"].to_numpy()[row]
        return pa.table(
            {
                "region": combine_hashes(parent.view(np.uint64), child + 1).view(
                    np.int64
                ),
                **{
                    name: strip[name].take(row)
                    for name in ("doc_id", "load", "shingles")
                },
                "hub": pa.array(hub_ids[child], mask=~has_hub),
                "parent": parent,
                "parent_load": strip["region_load"].take(row),
            }
        )

    strip_id = corpus.shard_id(n_strips, "doc_id").alias("strip")
    bucketed = members.select(
        "region", strip_id, "doc_id", "load", "shingles", "region_load"
    )
    cogrouped = bucketed.groupBy("region", "strip").cogroup(
        sample.groupBy("home", "part")
    )
    return cogrouped.applyInArrow(split_strip, MEMBER_SCHEMA)


def _decode_sets(column: ragged.Values) -> Sets:
    elements, bounds = ragged.flatten(column, np.uint64)
    return [elements[start:end] for start, end in pairwise(bounds)]


def _join_shard(shard: pa.Table, space: JaccardSpace, all_pairs: bool) -> pa.Table:
    shard = shard.sort_by("region")
    sets = _decode_sets(shard["shingles"])
    doc_ids = shard["doc_id"].to_numpy()
    has_hub = shard["hub"].is_valid().to_numpy()

    def build_result(offset: int, matches: np.ndarray) -> pa.Table:
        endpoints = doc_ids[offset + matches[:2]]
        if not all_pairs:
            return build_star_edges(*endpoints)
        columns = [
            endpoints.min(axis=0),
            endpoints.max(axis=0),
            *matches[2:].astype(np.int64),
        ]
        return pa.table(columns, ["left_id", "right_id", "intersection", "union"])

    results = [
        build_result(start, matches)
        for start, end in pairwise(ragged.run_bounds(shard["region"].to_numpy()))
        for matches in space.join(sets[start:end], has_hub[start:end])
        if matches.size
    ]
    return pa.concat_tables(
        [build_result(0, np.empty((4, 0), np.int32)), *results]
    ).combine_chunks()
