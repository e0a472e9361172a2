"""Connected components of a link table, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparklab.sources.storage import materialize


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Every linked node with the smallest node that it can reach: ``(node, root)``.

    Alternates two steps until each component is a star around its smallest node:
    every link moves its lower end to the smallest neighbour of that end, then every
    node ties its lower neighbours to the smallest of them. Each is a grouped minimum
    and a join, so a node with very many links is combined before the shuffle and
    never gathered; the number of rounds grows with the logarithm of the longest
    chain. Each round is written to the shared checkpoint folder.

    Links from a node to itself and links with a NULL end are ignored. An empty link
    table gives an empty result.
    """
    edges = materialize(
        links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("hi") != F.col("lo"))).distinct())
    while not _are_stars(edges):
        edges = materialize(_tie_lower_neighbours(_move_lower_ends(edges)))
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("root")).union(
        edges.select("lo", "lo").distinct())


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("smallest"))


def _are_stars(edges: DataFrame) -> bool:
    """True if every node has one lower neighbour and that one has none."""
    several = edges.groupBy("hi").count().where("count > 1").select("hi")
    chained = edges.join(edges.select(F.col("hi").alias("node")), F.col("lo") == F.col("node"), "left_semi").select("hi")
    return several.union(chained).isEmpty()


def _move_lower_ends(edges: DataFrame) -> DataFrame:
    near = _smallest_neighbour(edges)
    return (edges.join(near, F.col("lo") == F.col("node"), "left")
            .select("hi", F.coalesce("smallest", "lo").alias("lo")).distinct())


def _tie_lower_neighbours(edges: DataFrame) -> DataFrame:
    near = _smallest_neighbour(edges)
    tied = (edges.join(near, F.col("hi") == F.col("node")).where("lo != smallest")
            .select(F.col("lo").alias("hi"), F.col("smallest").alias("lo")))
    return tied.union(near.select("node", "smallest")).distinct()
