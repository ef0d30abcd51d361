"""Connected components of a graph of long ids, by distributed star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.scratch import stored


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(id, component) for every id in ``edges`` (a, b); a component is named by its smallest id.

    Edges are turned until every id points straight at the smallest of its component. Each
    round points the larger neighbours of an id at its smallest neighbour, then the smaller
    ones. Minima are combined before each shuffle, so an id with very many neighbours is
    no burden; the rounds grow with the logarithm of the longest chain.
    """
    edges = edges.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("to")).where("id > to").distinct()
    edges, before = stored(spark, edges, "components"), None
    while True:
        ends = edges.select(F.col("to").alias("hub"), "id").unionByName(edges.select(F.col("id").alias("hub"), F.col("to").alias("id")))
        least = ends.groupBy("hub").agg(F.min("id").alias("least")).select("hub", F.least("hub", "least").alias("least"))
        larger = edges.join(least, edges["to"] == least["hub"]).select("id", F.col("least").alias("to")).distinct()
        least = larger.groupBy("id").agg(F.min("to").alias("least"))
        smaller = larger.join(least, "id").where(F.col("to") > F.col("least")).select(F.col("to").alias("id"), F.col("least").alias("to"))
        edges = stored(spark, least.withColumnRenamed("least", "to").unionByName(smaller).distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "to").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select("id", F.col("to").alias("component")).unionByName(edges.select(F.col("to").alias("id"), F.col("to").alias("component")).distinct())
        before = now
