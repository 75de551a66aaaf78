"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfold.session import shared_dir


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of ``links``; component is the smallest reachable node.

    Alternates two joins: each node's larger neighbours are linked to its
    smallest neighbour, then its smaller ones are, until nothing changes.  The
    number of rounds grows with the logarithm of the longest chain, no round
    makes more links than it gets, and a node with very many neighbours is
    reduced by partial aggregation.  Every round is cut off by a checkpoint in
    the shared folder, so a lost executor costs at most one round.  Links with
    a null end are ignored; a node linked only to itself is returned as its
    own component.
    """
    shared_dir(links.sparkSession)
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull()).distinct().checkpoint()
    before = None
    while True:
        # u and all its neighbours that are larger than u point to its smallest neighbour
        both = edges.select("u", "v").union(edges.select(F.col("v"), F.col("u")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.where("v >= u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = large.where("u >= v").distinct()
        # u and its smaller neighbours point to the smallest of them
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        small = edges.join(least, "u")
        edges = small.select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
