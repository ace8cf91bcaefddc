"""Group parcels into projects as connected components of shared evidence.

Parcels sharing an appeal id, a deed document or a worksheet key belong to the
same project. A shared id is turned into a star (every member linked to the
group's lowest pin), never into all pairs, so a filing naming thousands of
parcels adds one edge per parcel. Components are found by contracting the links
to stars, checkpointing every round.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root

log = logging.getLogger(__name__)


def star_edges(df: DataFrame, group_col: str, node_col: str = "pin") -> DataFrame:
    """Edges (src, dst) linking each member of a group to the group's lowest node."""
    members = df.where(F.col(group_col).isNotNull() & F.col(node_col).isNotNull()).select(
        group_col, F.col(node_col).alias("src")).distinct()
    low = members.groupBy(group_col).agg(F.min("src").alias("dst"))
    return members.join(low, group_col).where(F.col("src") != F.col("dst")).select("src", "dst")


def _neighbours(edges: DataFrame) -> DataFrame:
    """Every edge in both directions."""
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def component_stars(edges: DataFrame) -> DataFrame:
    """Contract ``edges`` (src, dst) to stars: (src, dst) links each node to its component's lowest node.

    Alternates two steps until the edge set stops changing. The first links every
    larger neighbour of a node to the lowest one around it; the second does the same
    for the node and its smaller neighbours. Both shorten long chains by about half,
    so the number of rounds grows with the logarithm of the longest chain, and no
    step gathers the neighbours of a node. Lowest nodes and nodes without edges have no row.
    """
    checkpoint_root(edges.sparkSession)
    rounds = 0
    stars = edges.select("src", "dst").where("src != dst").distinct().checkpoint()
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == seen:
            log.info("links settled after %d rounds, %d parcels joined to a lower one", rounds, state[0])
            return stars
        if seen is not None:
            log.info("round %d: %d links changed to %d", rounds, seen[0], state[0])
        seen, rounds = state, rounds + 1
        both = _neighbours(stars)
        low = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("low"))
        large = both.where("dst > src").join(low, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct()
        least = large.groupBy("src").agg(F.min("dst").alias("low"))
        small = large.join(least, "src").where("dst != low").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        stars = small.unionByName(least.withColumnRenamed("low", "dst")).distinct().checkpoint()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node (``node``) with the lowest node of its component (``label``)."""
    stars = component_stars(edges).select(F.col("src").alias("node"), F.col("dst").alias("low"))
    return nodes.select("node").distinct().join(stars, "node", "left").select(
        "node", F.coalesce("low", "node").alias("label"))


def linked_projects(parcel_years: DataFrame, appeal_filings: DataFrame, deed_transfers: DataFrame,
                    xwalk: DataFrame) -> DataFrame:
    nodes = (parcel_years.select(F.col("pin").alias("node"))
             .unionByName(appeal_filings.select(F.col("pin").alias("node")))
             .unionByName(deed_transfers.select(F.col("pin").alias("node")))
             .unionByName(xwalk.select(F.col("keypin").alias("node")))
             .unionByName(xwalk.select(F.col("pin").alias("node")))
             .where(F.col("node").isNotNull()).distinct())
    edges = (star_edges(appeal_filings, "appeal_id")
             .unionByName(star_edges(deed_transfers, "sale_document_num"))
             .unionByName(xwalk.where(F.col("pin") != F.col("keypin")).select(
                 F.col("pin").alias("src"), F.col("keypin").alias("dst"))))
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(F.col("node").alias("pin"), F.col("label").alias("project_pin"),
                                              "component_size")


TILE = 1000  # members of an id that meet in one tile


def pairs_by_id(members: DataFrame, tile: int = TILE) -> DataFrame:
    """Every pair of pins (``pin_a`` below ``pin_b``) with a common ``id``, once per id, and the id's ``reach`` in pins.

    The members of a large id are dealt to groups of about ``tile``. Each pair of groups meets on its own,
    so the pairs of one id are spread over many tasks.
    """
    rows = members.where("id is not null and pin is not null").select("id", "pin").distinct()
    sizes = rows.groupBy("id").agg(F.count("*").alias("reach")).where("reach > 1")
    dealt = rows.join(sizes, "id").withColumn("groups", F.ceil(F.col("reach") / tile)).withColumn(
        "own", F.pmod(F.xxhash64("pin"), "groups"))
    other = F.explode(F.sequence(F.lit(0), F.col("groups") - 1))
    left = dealt.select("id", "reach", F.col("pin").alias("pin_a"), F.col("own").alias("a"), other.alias("b"))
    right = dealt.select("id", F.col("pin").alias("pin_b"), F.col("own").alias("b"), other.alias("a"))
    return left.join(right, ["id", "a", "b"]).where("pin_a < pin_b").select("pin_a", "pin_b", "id", "reach")


def project_linking_scores(appeal_filings: DataFrame, deed_transfers: DataFrame, xwalk: DataFrame) -> DataFrame:
    """For every pair of linked parcels, the ids that link them by kind of evidence and the reach of those ids."""
    links = xwalk.select("keypin", "pin").distinct()
    reach = links.groupBy("keypin").agg(F.count("*").alias("reach"))
    keyed = links.where("pin != keypin").join(reach, "keypin").select(
        F.least("pin", "keypin").alias("pin_a"), F.greatest("pin", "keypin").alias("pin_b"), "reach", F.lit("worksheet").alias("kind"))
    appeals = pairs_by_id(appeal_filings.select(F.col("appeal_id").alias("id"), "pin")).withColumn("kind", F.lit("appeal"))
    deeds = pairs_by_id(deed_transfers.select(F.col("sale_document_num").alias("id"), "pin")).withColumn("kind", F.lit("deed"))
    rows = appeals.drop("id").unionByName(deeds.drop("id")).unionByName(keyed)
    return rows.groupBy("pin_a", "pin_b").agg(
        *[F.count_if(F.col("kind") == k).alias(f"{k}_ids") for k in ("appeal", "deed", "worksheet")],
        F.min("reach").alias("rarest_reach"), F.max("reach").alias("widest_reach"))
