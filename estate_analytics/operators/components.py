"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from estate_analytics.session import ensure_checkpoint_dir


def _state(stars: DataFrame) -> Row:
    """Number and checksum of the links: equal when a step has changed nothing."""
    return stars.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` (its smallest node) for every node of the links ``a``, ``b``.

    Every node is relinked to its smallest neighbour, in turn from the larger
    and from the smaller end of its links, until only stars are left. The
    number of steps grows with the logarithm of the longest chain, and no
    group of links is gathered in one place.
    """
    ensure_checkpoint_dir(links.sparkSession)
    stars = (links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
             .distinct().checkpoint())
    state = _state(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min("to").alias("least"))
        large = (both.join(least, "node").where("to > node")
                 .select(F.col("to").alias("node"), F.least("least", "node").alias("to")).distinct())
        down = large.groupBy("node").agg(F.min("to").alias("least"))
        stars = (large.join(down, "node")
                 .select(F.explode(F.array("node", "to")).alias("node"), F.col("least").alias("to"))
                 .where("node <> to").distinct().checkpoint())
        now = _state(stars)
        if now == state:
            return (stars.select("node", F.col("to").alias("component"))
                    .unionByName(stars.select(F.col("to").alias("node"), F.col("to").alias("component")))
                    .distinct())
        state = now
