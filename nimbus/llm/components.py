"""Connected components of a link table, computed by Spark joins.

Large-star and small-star steps alternate: each step hangs the neighbours of
every node below the smallest node it knows, until every component is a star.
Each round ends in a checkpoint on shared storage, so a lost executor never
forces the rounds before it to run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.sources.workspace import shared_dir


def _hang(links: DataFrame, lowest: DataFrame) -> DataFrame:
    return links.join(lowest, "node").select(F.col("other").alias("node"), F.col("low").alias("other"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    lowest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
    return _hang(both.where("other > node"), lowest).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("node").agg(F.min("other").alias("low"))
    own = lowest.select("node", F.col("low").alias("other"))
    return _hang(links, lowest).unionByName(own).where("node <> other").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Members of every component with the smallest id they can reach.

    links has two id columns; their names, order, repeats and loops don't
    matter, and links with a null end are ignored. Returns node and
    component_id for every node but the smallest of each component.
    """
    shared_dir(links.sparkSession)
    a, b = (F.col(f"`{name}`") for name in links.columns)
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"), (a != b).alias("ends_differ"))
    links = links.where("ends_differ").drop("ends_differ").distinct().checkpoint()
    before = None
    while True:
        summary = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if summary == before:
            return links.withColumnRenamed("other", "component_id")
        before = summary
        links = _small_star(_large_star(links)).checkpoint()
