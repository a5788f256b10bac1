"""Connected components of large graphs, and groups of companies linked by money moved between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node`` and ``component``, the smallest node reachable from it, for every node with a link.

    Each round does two steps.  First every node points its larger neighbours
    at the smallest node it knows, then its smaller ones, until each
    component is a star around its smallest node.  The rounds grow with the logarithm of the
    longest path, not with the path.  Minima are combined before the shuffle
    and joined back, so a node with very many neighbours is never gathered
    in one place.  Rows with a null end are no links.
    """
    def fingerprint(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))")).first())

    # Every link points from its larger node u to its smaller node v.
    edges = (links.where(F.col(src) != F.col(dst))
             .select(F.greatest(src, dst).alias("u"), F.least(src, dst).alias("v")).distinct().checkpoint())
    before = None
    while (now := fingerprint(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.where("m < u").select("u", F.col("m").alias("v"))).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        edges = (large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.select("u", F.col("m").alias("v"))).distinct().checkpoint())
    roots = edges.select(F.col("v").alias("node")).distinct()
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(roots.select("node", F.col("node").alias("component"))))


def counterparty_groups(txns: DataFrame) -> DataFrame:
    """Groups of companies that moved money between them, labelled by their smallest company id."""
    pairs = txns.select(F.col("from_company_id").alias("src"), F.col("to_company_id").alias("dst"))
    groups = connected_components(pairs.distinct())
    alone = (pairs.select(F.explode(F.array("src", "dst")).alias("node")).where("node IS NOT NULL").distinct()
             .join(groups.select("node"), "node", "left_anti"))
    return (groups.unionByName(alone.select("node", F.col("node").alias("component")))
            .select(F.col("node").alias("company_id"), F.col("component").alias("group_id")))


# Reference SQL (DuckDB): the same components by a recursive walk over the links.
COUNTERPARTY_GROUPS_SQL = """
WITH RECURSIVE
e AS (SELECT DISTINCT from_company_id AS a, to_company_id AS b FROM loan_transactions
      WHERE from_company_id IS NOT NULL AND to_company_id IS NOT NULL),
links AS (SELECT a AS src, b AS dst FROM e UNION SELECT b, a FROM e),
nodes AS (SELECT src AS n FROM links UNION SELECT a FROM e UNION SELECT b FROM e),
walk(n, g) AS (SELECT n, n FROM nodes
               UNION SELECT l.dst, w.g FROM walk w JOIN links l ON l.src = w.n)
SELECT n AS company_id, min(g) AS group_id FROM walk GROUP BY n"""
