"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.llm.steps import stored
from devpulse.session import work_dir


def _nearest(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node among it and them.

    Only larger neighbours are relinked, or, with ``smaller_only``, the smaller ones and the node.
    """
    if smaller_only:
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return moved.unionByName(least.select("a", F.col("least").alias("b"))).where("a > b").distinct()
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """For each node with a link, ``node`` and ``component``, its component's smallest node.

    ``links`` has the columns a and b. Links of nodes to themselves count for nothing. The number
    of rounds grows with the logarithm of the longest chain; each is written to the work folder.
    """
    folder, turn, before = work_dir(links.sparkSession, "components"), 0, None
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    while True:
        links = stored(links, f"{folder}/{turn}")
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
        if state == before:
            break
        before, turn = state, turn + 1
        links = _nearest(_nearest(links, False), True)
    roots = links.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
