"""Connected components of a graph too large for one machine.

Alternates two steps until nothing changes: every node links its larger neighbours to the
smallest node it knows, then its smaller ones.  The edge list never grows, paths shrink
by about half a round, and what remains is one star per component.  Neighbour minima are
pre-aggregated before the shuffle, and the joins that follow let adaptive execution split
a node with very many neighbours.  Every round is written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.session import stored


def _star(pairs: DataFrame) -> DataFrame:
    """For ``(node, other)``: link every ``other`` and the node to the least of them all."""
    least = pairs.groupBy("node").agg(F.min("other").alias("least")) \
        .withColumn("least", F.least("node", "least"))
    return pairs.join(least, "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges (a, b)``; the root is its component's least node."""
    pairs = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a <> b").distinct(), "components")
    state = None
    while True:
        summary = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if summary == state:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")) \
                .unionAll(pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = summary
        both = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
                                              F.struct(F.col("b").alias("node"), F.col("a").alias("other"))))
                            .alias("p")).select("p.*")
        larger = _star(both).filter("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        smaller = _star(larger.distinct())
        pairs = stored(smaller.select(F.explode(F.array(
            F.struct(F.col("other").alias("a"), F.col("least").alias("b")),
            F.struct(F.col("node").alias("a"), F.col("least").alias("b")))).alias("p")).select("p.*")
            .filter("a <> b").distinct(), "components")
