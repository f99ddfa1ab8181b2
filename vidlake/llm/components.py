"""Connected components of a large graph, by rounds of aggregation."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlake.llm.hot_keys import with_totals
from vidlake.sinks.workspace import work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges (a long, b long)`` with the least node it is connected to.

    Each round points the neighbours of a node to the least of them, first the
    greater and then the lesser ones, until every component is a star around
    its least node.  Rounds grow with the logarithm of the longest path; each
    is written to the shared work folder, so lineage stays short.
    """
    spark = edges.sparkSession
    folder = work_dir(spark, "components")

    def star(pairs: DataFrame, greater: bool) -> DataFrame:
        both = pairs.union(pairs.select("b", "a")) if greater else pairs
        # The centre of a star has a row for each neighbour, so its rows are spread over tasks.
        found = with_totals(both, "a", "b", least=F.least("a", F.min("b")))
        moved = found.where("b > a") if greater else found
        pointed = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
        if not greater:
            pointed = pointed.union(found.select("a", F.col("least").alias("b")))
        return pointed.where("a <> b").distinct()

    def written(pairs: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        pairs.write.parquet(f"{folder}/{name}")
        stored = spark.read.schema(pairs.schema).parquet(f"{folder}/{name}")
        return stored, tuple(stored.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    pairs, state = written(pairs, "start")
    for number in count():
        before = state
        pairs, state = written(star(star(pairs, greater=True), greater=False), f"round-{number}")
        if state == before:
            break
    stars = pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
