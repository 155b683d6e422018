"""Connected components of a link table, by alternating star operations.

A large star points every larger neighbour of a node at the smallest node it
knows; a small star does the same for the smaller neighbours.  Alternating
them turns every component into one star around its smallest id in a
logarithmic number of steps, with a link table that never grows.  Links that
are such stars already are left as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.streaming.scratch import ensure_checkpoint_dir


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One step over links (a, b) with a > b."""
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    sides = links.unionByName(turned) if large else links
    lowest = sides.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    moved = sides.join(lowest, "a")
    if large:
        pairs = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        own = lowest.select("a", F.col("low").alias("b"))
        pairs = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(own)
    pairs = pairs.where("a > b")
    return pairs if large else pairs.distinct()  # repeats do no harm in between


def _are_stars(links: DataFrame) -> bool:
    """Whether every node has one link at most to a smaller node, which has none itself."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.unionByName(links.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    sums = ends.groupBy("node").agg(F.sum("up").alias("ups"), F.max("down").alias("down"))
    return not sums.agg(F.max((F.col("ups") + F.col("down") > 1) & (F.col("ups") > 0))).first()[0]


def stars(links: DataFrame) -> DataFrame:
    """(node, component) for every node of links (a, b) but the smallest of its component, whose id names it.

    Nulls and self-links are ignored; repeated links and either direction are
    fine; no links give no rows.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.where("a > b").distinct().checkpoint()
    while not _are_stars(links):
        links = _star(_star(links, large=True), large=False).checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of links (a, b); component is its smallest id.

    Links are read as ``stars`` reads them.
    """
    found = stars(links)
    return found.unionByName(found.select(F.col("component").alias("node"), "component").distinct())
