"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgecost.llm.tables import stored


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for each node of an edge; the component is its least node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its least neighbour, then its smaller ones. Both shrink any
    graph to stars in few passes. Edges with a null end and loops are left out.
    """
    links = stored(_downward(edges.select(F.col(a).alias("hi"), F.col(b).alias("lo"))), "links")
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.min("lo").alias("least"))
        large = (
            both.join(least, "hi")
            .where(F.col("lo") > F.col("hi"))
            .select(F.col("lo").alias("hi"), F.least("least", "hi").alias("lo"))
        )
        large = _downward(large)
        least = large.groupBy("hi").agg(F.min("lo").alias("least"))
        small = large.join(least, "hi").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
        links = stored(_downward(small.unionByName(least.select("hi", F.col("least").alias("lo")))), "links")
        before, state = state, _state(links)
        if before == state:
            break
    roots = links.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(roots)


def _downward(edges: DataFrame) -> DataFrame:
    return (
        edges.where(F.col("hi") != F.col("lo"))
        .select(F.greatest("hi", "lo").alias("hi"), F.least("hi", "lo").alias("lo"))
        .distinct()
    )


def _state(links: DataFrame) -> tuple:
    total = F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)"))
    return tuple(links.agg(F.count("*"), total).first())
