"""Graph operators over tables of links. Each round is written below the shared checkpoint folder,
so a lost executor repeats one round at most."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.session import work_dir


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def connected(links: DataFrame) -> DataFrame:
    """The nodes of links (columns a and b) with ``component``, the smallest node connected to each.

    In every round a node takes the smallest component around it, and then that component's own
    one, so the rounds grow with the logarithm of the longest chain on most graphs. A link of a
    node to itself makes it a component of its own; links with a NULL are left out.
    """
    folder = work_dir(links.sparkSession, "connected")
    links = links.select("a", "b").dropna()
    links = _written(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), f"{folder}/links")
    found = links.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("component"))
    rounds = 0
    while True:
        found = _written(found, f"{folder}/{rounds}")
        around = links.join(found, links.b == found.node).groupBy("a").agg(F.min("component").alias("around"))
        nearer = found.join(around, found.node == around.a).select("node", F.least("component", "around").alias("near"), "component")
        if nearer.where("near < component").isEmpty():
            return found
        own = found.select(F.col("node").alias("near"), F.col("component").alias("next"))
        found = nearer.join(own, "near").select("node", F.least("near", "next").alias("component"))
        rounds += 1


def visit_shares(votes: DataFrame, follow: float = 0.85, exact: float = 1e-3, steps: int = 5) -> DataFrame:
    """Long-run share of visits of an endless walk along votes (columns voter, author and n).

    With probability ``follow`` the walk goes from a person to one they voted for, by number of
    votes; otherwise, and always from people without votes, to anyone. Returns ``person`` and
    ``share`` for all voters and authors; the shares sum to 1, each within ``exact`` of its value.

    Up to a common factor, a person's share is 1 plus what voters pass on. Rounds add longer and
    longer ways to that sum. What is missing shrinks at least by ``follow`` a step in the long run,
    which tells when to stop.
    """
    folder = work_dir(votes.sparkSession, "visits")
    cast = votes.groupBy("voter").agg(F.sum("n").alias("cast"))
    passed = votes.join(cast, "voter").select("voter", "author", (F.col("n") / F.col("cast") * follow).alias("part"))
    passed = _written(passed, f"{folder}/votes")
    # Only what voters get is passed on; all others are counted once, at the end.
    among = _written(passed.join(passed.select(F.col("voter").alias("author")).distinct(), "author", "left_semi"), f"{folder}/among")

    def step(links: DataFrame, scores: DataFrame | None) -> DataFrame:
        score = F.lit(1.0)
        if scores is not None:
            links = links.join(scores.select(F.col("person").alias("voter"), "score"), "voter", "left")
            score = F.coalesce("score", F.lit(1.0))
        return links.groupBy(F.col("author").alias("person")).agg((1 + F.sum(F.col("part") * score)).alias("score"))

    scores, rounds = None, 0
    while True:
        for _ in range(steps - 1):
            scores = step(among, scores)
        last = step(among, scores).join(scores.withColumnRenamed("score", "before"), "person")
        scores = _written(last, f"{folder}/{rounds}")
        change = scores.agg(F.max(1 - F.col("before") / F.col("score"))).first()[0] or 0.0
        scores, rounds = scores.drop("before"), rounds + 1
        if change * follow / (1 - follow) <= exact / 2:
            break
    people = passed.select(F.explode(F.array("voter", "author")).alias("person")).distinct()
    whole = people.join(step(passed, scores), "person", "left").select("person", F.coalesce("score", F.lit(1.0)).alias("score"))
    whole = _written(whole, f"{folder}/people")
    total = whole.agg(F.sum("score")).first()[0] or 1.0
    return whole.select("person", (F.col("score") / total).alias("share"))
