"""Connected components of a link table, found by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actigrid.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (node, low): the smallest node reachable.

    In each round every node is tied to its smallest lower neighbour; its other neighbours are
    tied to that one, and each link goes on to where its lower end is tied. The link table never
    grows, chains halve, and after a few rounds every component is a star around its smallest
    node. The driver only sees whether a round still found something to do. Links with a null
    end are ignored; without links the result is empty.
    """
    links = links.where("node is not null and low is not null and node != low")
    links = links.select(F.greatest("node", "low").alias("node"), F.least("node", "low").alias("low"))
    links, open_ends = links.distinct(), True
    while open_ends:
        links = stored(links, "links")
        parents = links.groupBy("node").agg(F.min("low").alias("parent"), F.count("*").alias("n"))
        above = parents.select(F.col("node").alias("low"), F.col("parent").alias("above"))
        ends = links.join(parents, "node").join(above, "low", "left")
        open_ends = bool(ends.where("n > 1 or above is not null").take(1))
        if open_ends:
            tied = F.array(
                F.struct("node", F.coalesce("above", "parent").alias("low")),
                F.struct(F.greatest("low", "parent").alias("node"), F.least("low", "parent").alias("low")),
                F.struct(F.col("low").alias("node"), F.col("above").alias("low")),
            )
            links = ends.select(F.explode(tied).alias("link")).select("link.*").where("node > low").distinct()
    return links.select("node", F.col("low").alias("component")).unionByName(
        links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
