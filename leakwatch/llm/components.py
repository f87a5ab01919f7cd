"""Connected components of a distributed set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (a, b): node and root, its smallest node.

    Every round, each node points to the smallest root among its neighbours'
    and its own, then to that root's root, so distances halve and the rounds
    grow with the logarithm of the longest path. Minima are combined before
    the shuffle, so a node with very many links costs no task more than others.
    Each round's roots are cut off from their lineage in the shared checkpoint
    folder. No link or node reaches the driver.
    """
    links = links.select("a", "b").where("a <> b")
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    roots = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")) \
        .select("node", F.least("node", "root").alias("root")).checkpoint()
    while True:
        offered = both.join(roots, both.b == roots.node).groupBy("a").agg(F.min("root").alias("offer"))
        # The old root takes the offer too, so that whole trees move at once.
        moves = roots.join(offered, roots.node == offered.a) \
            .select("node", F.col("root").alias("old"), F.least("root", "offer").alias("new"))
        hooks = moves.select("node", "new").union(moves.select(F.col("old").alias("node"), "new")) \
            .groupBy("node").agg(F.min("new").alias("new"))
        onward = hooks.select(F.col("node").alias("at"), F.col("new").alias("onward"))
        stepped = roots.join(hooks, "node").join(onward, F.col("new") == F.col("at"), "left") \
            .select("node", F.col("root").alias("old"),
                    F.least("new", F.coalesce("onward", "new")).alias("root")).checkpoint()
        changed = stepped.where("old <> root").limit(1).count()
        roots = stepped.drop("old")
        if not changed:
            return roots
