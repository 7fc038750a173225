"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.session import work_folder


def saved(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared working folder and read again: later steps don't repeat its work."""
    folder = work_folder(spark, name, unique=True)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node of ``links`` (columns ``a``, ``b``); the component is its smallest node.

    Each pass hooks every node's neighbours to the smallest of them, first the larger
    neighbours, then the smaller ones, until only stars are left.  The number of passes grows
    with the logarithm of the graph.  A null link or a link to itself counts for nothing.
    """
    edges = saved(
        spark,
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct(),
        "links",
    )

    def fingerprint(of: DataFrame) -> tuple:
        return tuple(of.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    before = fingerprint(edges)
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", "m"))
        edges = saved(spark, small.where("u != v").distinct(), "links")
        if (now := fingerprint(edges)) == before:
            break
        before = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct()
    )
