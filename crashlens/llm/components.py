"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.staging import staged


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two long columns ``a, b``).

    The component is its smallest node.  Each round first ties the larger
    neighbours of a node to its smallest one, then the smaller neighbours; both
    keep the graph connected, and the rounds end when every component is a
    star around its smallest node.  A node may have very many links: its smallest neighbour is
    found by partial minima, and is written down before it is joined with the
    links, so that Spark can split those of one node over several tasks.
    """
    edges = staged(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .where("u <> v").distinct(), "links")
    while True:
        both = edges.union(edges.select("v", "u"))
        least = staged(both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("n"), F.least("u", "m").alias("m")), "least")
        large = (both.join(least, F.col("u") == F.col("n")).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least.where("m < n").select("n", "m")).distinct())
        large = staged(large, "links")
        least = staged(large.groupBy("u").agg(F.min("v").alias("m")).withColumnRenamed("u", "n"), "least")
        tied = large.join(least, F.col("u") == F.col("n"))
        small = staged(tied.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
                       .union(least.select("n", "m")).distinct(), "links")
        roots = small.select(F.col("v").alias("root")).distinct()
        if small.join(roots, F.col("u") == F.col("root"), "left_semi").isEmpty() and \
                small.groupBy("u").count().where("count > 1").isEmpty():
            return small.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots.select("root", "root"))
        edges = small
