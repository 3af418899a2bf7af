"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root

log = logging.getLogger(__name__)


def connected_components(links: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """Label every vertex with the smallest vertex of its component.

    ``links`` has two columns, the ends of each link, of any type with an
    order; direction, repeats and self-links do not matter, and links with
    a NULL end are ignored. ``vertices`` (one column) adds vertices that
    may have no link. Returns ``id`` and ``component``.

    Every round, each vertex offers the smallest label it sees among its
    neighbours both to itself and to the vertex that its own label names.
    The second offer merges whole groups at once, so chains of any length
    settle in a number of rounds that grows with their logarithm; there is
    no limit on rounds. Labels are cut from their lineage by a reliable
    checkpoint each round.
    """
    checkpoint_root(links.sparkSession)
    a, b = links.columns
    ends = links.select(F.col(a).alias("id"), F.col(b).alias("other")).where(
        F.col("id").isNotNull() & F.col("other").isNotNull()
    )
    both = ends.unionByName(ends.select(F.col("other").alias("id"), F.col("id").alias("other")))
    edges = both.where(F.col("id") != F.col("other")).distinct().checkpoint()
    ids = edges.select("id")
    if vertices is not None:
        ids = ids.unionByName(vertices.toDF("id").where(F.col("id").isNotNull()))
    labels = (
        ids.select("id", F.lit(None).cast(ids.schema["id"].dataType).alias("other"))
        .unionByName(edges)
        .groupBy("id")
        .agg(F.min("other").alias("other"))
        .select("id", F.least("id", "other").alias("label"))
        .checkpoint()
    )
    rounds = 0
    while True:
        rounds += 1
        named = labels.select(F.col("id").alias("label"), F.col("label").alias("up"))
        state = labels.join(named, "label").select("id", "label", "up")
        seen = (
            edges.join(state.select(F.col("id").alias("other"), "up"), "other")
            .groupBy("id")
            .agg(F.min("up").alias("seen"))
        )
        offers = state.join(seen, "id", "left")
        own = offers.select("id", F.least("up", "seen").alias("label"), F.col("label").alias("old"))
        passed = offers.where(F.col("seen") < F.col("label")).select(
            F.col("label").alias("id"), F.col("seen").alias("label"), F.lit(None).cast(ids.schema["id"].dataType).alias("old")
        )
        settled = (
            own.unionByName(passed).groupBy("id").agg(F.min("label").alias("label"), F.min("old").alias("old")).checkpoint()
        )
        labels = settled.select("id", "label")
        if settled.where(F.col("label") != F.col("old")).limit(1).count() == 0:
            log.info("components settled after %d rounds", rounds)
            return labels.withColumnRenamed("label", "component")
