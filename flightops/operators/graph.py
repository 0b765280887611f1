"""Graph algorithms built on iterative joins with checkpointing. Edges are DataFrames with ``src`` and ``dst``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from flightops.operators.groups import (
    KeyDistribution,
    join_summary,
    salted_join,
    union_all,
)
from flightops.sources.literals import create_local_df
from flightops.storage.scratch import checkpoint, checkpoint_to_parquet

_PATH_DOUBLING_MIN_HOPS = 4
_STEPS_PER_CHECKPOINT = 5


def shortest_path_lengths(edges_df: DataFrame, within: Sequence[str]) -> DataFrame:
    """Compute the minimum ``hops`` between all reachable node pairs, separately per group of the ``within`` columns.

    Runs a breadth-first search from all nodes at once, extending only the frontier in each iteration. Early
    iterations add single edges, which cheaply covers most of a hub-and-spoke network. Later ones add all known
    paths (path doubling), so a long chain takes a logarithmic number of iterations.
    """
    path_keys = [*within, "src", "dst"]
    endpoints_differ = col("src") != col("dst")
    paths_df = one_hop_df = checkpoint_to_parquet(
        edges_df.filter(endpoints_differ)
        .select(*path_keys, lit(1).alias("hops"))
        .distinct()
    )
    depth = 1
    while not (frontier_df := paths_df.filter(col("hops") == depth)).isEmpty():
        extensions_df, stride = (
            (one_hop_df, 1) if depth < _PATH_DOUBLING_MIN_HOPS else (paths_df, depth)
        )
        candidates_df = (
            frontier_df.select(*within, "src", col("dst").alias("via"))
            .join(extensions_df.withColumnRenamed("src", "via"), [*within, "via"])
            .select(*path_keys, (col("hops") + depth).alias("hops"))
        )
        paths_df = checkpoint_to_parquet(
            paths_df.unionByName(candidates_df.filter(endpoints_differ))
            .groupBy(*path_keys)
            .agg(F.min("hops").alias("hops"))
        )
        depth += stride
    return paths_df


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label every ``node`` that has an edge to another node with its ``component``, a representative node id.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020): each
    node is merged into the neighbour with the lowest hash. The graph shrinks by a constant factor per round, so even
    a long chain takes a logarithmic number of rounds, and no round needs a whole component in one partition. The first
    round ranks by node id instead, which immediately resolves the star graphs that callers build around a lowest id.
    Joins that relabel a hub's edges, or the nodes merged into it, are salted to avoid skew.
    """

    def normalize_edges(df: DataFrame) -> DataFrame:
        ordered_df = df.select(
            least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
        )
        return checkpoint_to_parquet(
            ordered_df.filter(col("src") != col("dst")).distinct()
        )

    remaining_df = normalize_edges(edges_df)
    rounds = []
    while num_edges := remaining_df.count():
        # Hashing a bigint is a bijection, so distinct nodes never tie.
        src_rank, dst_rank = (
            xxhash64(lit(len(rounds)), endpoint) if rounds else col(endpoint)
            for endpoint in ("src", "dst")
        )
        candidates_df = remaining_df.select(
            explode(array("src", "dst")).alias("node"),
            when(src_rank < dst_rank, col("src")).otherwise(col("dst")).alias("offer"),
            least(src_rank, dst_rank).alias("rank"),
        )
        representative = min_by("offer", "rank").alias("component")
        degree = count("*").alias("count")
        nodes_df = checkpoint(candidates_df.groupBy("node").agg(representative, degree))
        mapping_df = nodes_df.drop("count")
        distribution = KeyDistribution.from_counts(nodes_df, ["node"], 2 * num_edges)
        rounds.append((mapping_df, distribution))
        remaining_df = normalize_edges(
            _relabel_endpoints(remaining_df, ["src", "dst"], mapping_df, distribution)
        )

    labels_df = rounds.pop()[0] if rounds else remaining_df.toDF("node", "component")
    for mapping_df, distribution in reversed(rounds):
        labels_df = _relabel_endpoints(
            mapping_df, ["component"], labels_df, distribution
        )
    return labels_df


def _relabel_endpoints(
    pairs_df: DataFrame,
    endpoint_cols: Sequence[str],
    mapping_df: DataFrame,
    distribution: KeyDistribution,
) -> DataFrame:
    """Replace the ``endpoint_cols`` of distinct node pairs with their component in ``mapping_df``, where one exists."""
    relabelled_df = pairs_df.withColumn("_pair", xxhash64(*pairs_df.columns))
    for endpoint in endpoint_cols:
        targets_df = mapping_df.select(
            col("node").alias(endpoint), col("component").alias("_target")
        )
        joined_df = salted_join(
            relabelled_df,
            targets_df,
            replace(distribution, keys=[endpoint]),
            "_pair",
            "left",
        )
        relabelled_df = joined_df.withColumn(
            endpoint, coalesce("_target", endpoint)
        ).drop("_target")
    return relabelled_df.select(*pairs_df.columns)


def page_rank(
    nodes_df: DataFrame, edges_df: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute a weighted PageRank ``score`` per ``node``. Edges must link known nodes and have a positive ``weight``.

    Uniformly distributed mass (teleportation and the scores of dangling nodes) is routed through one virtual node
    with a null id. Each iteration is then one join and one sum, with no global aggregation.
    """
    num_nodes = nodes_df.count()
    if not num_nodes:
        return nodes_df.select("node", lit(0.0).alias("score"))
    virtual_node = lit(None).cast(nodes_df.schema["node"].dataType)
    weights_df = checkpoint(
        edges_df.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    )
    out_weights_df = weights_df.groupBy("src").agg(F.sum("weight").alias("total"))
    dangling_df = (
        nodes_df.select(col("node").alias("src"))
        .join(out_weights_df, "src", "left_anti")
        .toDF("dst")
    )

    transition_prob = (damping * col("weight") / col("total")).alias("share")
    uniform_df = nodes_df.select(
        virtual_node.alias("src"),
        col("node").alias("dst"),
        lit(1 / num_nodes).alias("share"),
    )
    to_nodes_df = (
        join_summary(weights_df, out_weights_df, ["src"])
        .select("src", "dst", transition_prob)
        .unionByName(uniform_df)
    )
    via_dangling_df = to_nodes_df.join(dangling_df, "dst").select(
        "src", virtual_node.alias("dst"), (damping * col("share")).alias("share")
    )
    teleport_df = nodes_df.select(
        col("node").alias("src"),
        virtual_node.alias("dst"),
        lit(1 - damping).alias("share"),
    )
    transitions_df = checkpoint(
        union_all([to_nodes_df, via_dangling_df, teleport_df]).repartition("src", "dst")
    )

    virtual_score = 1 - damping + damping * dangling_df.count() / num_nodes
    scores_df = union_all(
        [
            nodes_df.select("node", lit(1 / num_nodes).alias("score")),
            create_local_df(nodes_df.sparkSession, [(virtual_score,)], "score double"),
        ]
    )
    for step in range(1, iterations + 1):
        contributions_df = transitions_df.join(
            scores_df, col("src").eqNullSafe(col("node"))
        )
        scores_df = contributions_df.groupBy(col("dst").alias("node")).agg(
            F.sum(col("share") * col("score")).alias("score")
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            scores_df = checkpoint(scores_df)
    return scores_df.filter(isnotnull("node"))
