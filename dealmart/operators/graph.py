"""Outlet groups: connected components of outlets linked by shared deals, chains or
business accounts in the mapping documents.

Components are found with the alternating large-star / small-star algorithm on an
edge DataFrame (Kiveris et al., "Connected Components in MapReduce and Beyond",
SoCC 2014). Each round is a few aggregations and joins keyed by node, converging in
O(log^2 n) rounds; hubs with very many outlets are handled by map-side minimum
aggregation. Every round is checkpointed to the shared checkpoint folder, so the
lineage stays short and a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealmart.operators.merchants import deal_mapping_links
from dealmart.session import cut_lineage

# Node ids are text with a kind prefix; outlets sort before every hub, so the
# smallest node of a component is its smallest outlet id.
OUTLET, DEAL, CHAIN, ACCOUNT = "0|", "1d|", "1c|", "1b|"


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    # A hub node with very many outlets: its minimum is pre-aggregated map-side and
    # the join back is split by adaptive skew handling, so it never sits in one task.
    both = _undirected(edges)
    low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        both.where(F.col("v") > F.col("u"))
        .join(low, "u")
        .select(F.col("v").alias("a"), F.col("m").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    both = _undirected(edges).where(F.col("v") <= F.col("u"))
    low = both.groupBy("u").agg(F.min("v").alias("m"))
    joined = both.join(low, "u")
    return (
        joined.select(F.col("v").alias("a"), F.col("m").alias("b"))
        .unionByName(joined.select(F.col("u").alias("a"), F.col("m").alias("b")))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def _is_settled(edges: DataFrame) -> bool:
    """Whether every node has one edge to a smaller node at most, and none of those has one.

    Then each component is a star around its smallest node.
    """
    ends = edges.select(F.explode(F.array(F.struct("a", F.lit(1)), F.struct(F.col("b").alias("a"), F.lit(0)))).alias("end"))
    nodes = ends.select("end.a", F.col("end.col2").alias("up")).groupBy("a")
    return nodes.agg(F.sum("up").alias("up"), F.min("up").alias("low")).where("up > 1 OR up = 1 AND low = 0").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``edges`` has columns ``a`` and ``b`` of one type that can be ordered. Returns (node,
    component); a node whose only edge leads to itself is its own component. Rounds go on
    until all components are stars.
    """
    start = cut_lineage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    current = start.where(F.col("a") != F.col("b"))
    while not _is_settled(current):
        current = cut_lineage(_small_star(_large_star(current)))
    nodes = _undirected(start).select(F.col("u").alias("node")).distinct()
    roots = _undirected(current).groupBy(F.col("u").alias("node")).agg(F.min("v").alias("m"))
    return nodes.join(roots, "node", "left").select(
        "node", F.least(F.col("node"), F.coalesce("m", F.col("node"))).alias("component")
    )


def _contract_hubs(edges: DataFrame) -> DataFrame:
    """Replace each hub by a star on its smallest outlet: outlet -> hub minimum.

    Outlets sharing a hub end up one edge apart, so the iteration starts close to its
    result. The per-hub minimum is aggregated map-side; every outlet keeps an edge to
    itself so outlets of a single hub stay in the node set.
    """
    hub_min = edges.groupBy(F.col("b").alias("hub")).agg(F.min("a").alias("m"))
    return (
        edges.join(hub_min, edges["b"] == hub_min["hub"])
        .select(F.col("a"), F.col("m").alias("b"))
        .distinct()
    )


def merchant_account_groups(mapping: DataFrame) -> DataFrame:
    """Per outlet: its group (smallest outlet id text of its component) and group size."""
    links = deal_mapping_links(mapping).where(F.col("merchant_id").isNotNull())
    outlet = F.concat(F.lit(OUTLET), F.col("merchant_id"))
    hubs = [(DEAL, "deal_id"), (CHAIN, "chain_id"), (ACCOUNT, "business_account_id")]
    edges = None
    for prefix, col in hubs:
        part = links.where(F.col(col).isNotNull()).select(
            outlet.alias("a"), F.concat(F.lit(prefix), F.col(col)).alias("b")
        )
        edges = part if edges is None else edges.unionByName(part)
    labels = connected_components(_contract_hubs(edges.distinct())).where(
        F.col("node").startswith(OUTLET)
    )
    strip = len(OUTLET) + 1
    groups = labels.select(
        F.substring("node", strip, 1 << 30).alias("merchant_id"),
        F.substring("component", strip, 1 << 30).alias("group_id"),
    )
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select("merchant_id", "group_id", "group_size")
