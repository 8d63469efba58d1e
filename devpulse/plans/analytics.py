"""The analyst questions over the stored tables.

* languages each person ships in (merged pull requests per author and language),
* who writes and who pushes the code of the busiest pull-request repos,
* which developers work together (pairs sharing repos, degrees, collaboration network),
* how often stars turn into forks and pull requests.

Each function takes stored-table DataFrames and returns a lazy DataFrame. Ties at every cut-off
are broken on stable columns so results are deterministic.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from devpulse.session import checkpoint_root

# --------------------------------------------------------------------------- languages


def counted_merges(events: DataFrame) -> DataFrame:
    """Merged pull-request events with an author and a language, whose actor is not a bot.

    The bot test is on the event's actor (often whoever merged), not on the author.
    """
    return events.where(
        (F.col("event_type") == "PullRequestEvent")
        & (F.col("pr_merged") == F.lit(True))
        & F.col("pr_author_login").isNotNull()
        & F.col("pr_language").isNotNull()
        & (F.col("is_bot") == F.lit(False))
    ).select(F.col("pr_author_login").alias("actor"), F.col("pr_language").alias("language"))


def merged_language_counts(events: DataFrame) -> DataFrame:
    """Merge counts per author and language with each author's total over all languages.

    Aggregated map-side first, so the per-author window only sees one row per language.
    """
    counts = counted_merges(events).groupBy("actor", "language").agg(
        F.count(F.lit(1)).alias("merge_count")
    )
    return counts.withColumn(
        "author_total", F.sum("merge_count").over(Window.partitionBy("actor"))
    )


def top_languages(events: DataFrame, min_merged: int = 10, k: int = 3) -> DataFrame:
    """Top ``k`` languages by merged PRs for each author with at least ``min_merged`` merges."""
    counts = merged_language_counts(events).where(F.col("author_total") >= min_merged)
    rank = F.row_number().over(
        Window.partitionBy("actor").orderBy(F.desc("merge_count"), F.asc("language"))
    )
    return counts.withColumn("_rank", rank).where(F.col("_rank") <= k).select(
        "actor", "language", "merge_count"
    )


# --------------------------------------------------------------------------- repos


def top_pr_repos(events: DataFrame, n: int = 50) -> DataFrame:
    """Repos ranked by pull-request events of any action, per ``(repo_id, repo_name)``.

    Order: count descending, repo id, repo name; the first ``n`` with ``pr_rank``.
    """
    counts = (
        events.where(F.col("event_type") == "PullRequestEvent")
        .groupBy("repo_id", "repo_name")
        .agg(F.count(F.lit(1)).alias("pr_count"))
    )
    order = [F.desc("pr_count"), F.asc("repo_id"), F.asc("repo_name")]
    top = counts.orderBy(*order).limit(n)
    return top.withColumn("pr_rank", F.row_number().over(Window.orderBy(*order)))


def _top_repo_ids(top: DataFrame) -> DataFrame:
    """Repo ids of a top-``n`` list with how many entries each has (renames give two).

    The list holds at most ``n`` rows, so broadcasting it is bounded by the parameter.
    """
    return F.broadcast(top.groupBy("repo_id").agg(F.count(F.lit(1)).alias("_entries")))


def top_commit_authors(events: DataFrame, commits: DataFrame, n: int = 50, k: int = 5) -> DataFrame:
    """Top ``k`` commit authors (name and email) by non-forced commits for each top repo.

    A commit counts once per top-list entry of its repo id, so a repo listed under two names
    counts double. A NULL email is its own group.
    """
    repos = _top_repo_ids(top_pr_repos(events, n))
    counted = (
        commits.where((F.col("forced") == F.lit(False)) & F.col("author_name").isNotNull())
        .join(repos, "repo_id", "left_semi")
        .groupBy("repo_id", "author_name", "author_email")
        .agg(F.count(F.lit(1)).alias("_commits"))
        .join(repos, "repo_id")
        .withColumn("commit_count", F.col("_commits") * F.col("_entries"))
    )
    rank = F.row_number().over(
        Window.partitionBy("repo_id").orderBy(
            F.desc("commit_count"), F.asc("author_name"), F.asc_nulls_last("author_email")
        )
    )
    return counted.withColumn("commit_author_rank", rank).where(
        F.col("commit_author_rank") <= k
    ).select("repo_id", "author_name", "author_email", "commit_count", "commit_author_rank")


def top_pushers(events: DataFrame, commits: DataFrame, n: int = 50, k: int = 5) -> DataFrame:
    """Top ``k`` pushers by distinct pushes for each top repo; forced pushes included."""
    repos = _top_repo_ids(top_pr_repos(events, n))
    counted = (
        commits.join(repos, "repo_id", "left_semi")
        .groupBy("repo_id", "pusher_login")
        .agg(F.count_distinct("event_id").alias("push_count"))
    )
    rank = F.row_number().over(
        Window.partitionBy("repo_id").orderBy(F.desc("push_count"), F.asc("pusher_login"))
    )
    return counted.withColumn("pusher_rank", rank).where(F.col("pusher_rank") <= k).select(
        "repo_id", "pusher_login", "push_count", "pusher_rank"
    )


def authors_vs_pushers(events: DataFrame, commits: DataFrame, n: int = 50, k: int = 5) -> DataFrame:
    """Top commit authors beside top pushers for each busiest PR repo.

    The two lists are matched on repo id alone, giving their cross product (up to ``k*k`` rows
    per entry, not aligned pairs). A missing list gives NULL columns; a repo with neither gives
    one row with seven NULLs.
    """
    top = top_pr_repos(events, n)
    authors = top_commit_authors(events, commits, n, k)
    pushers = top_pushers(events, commits, n, k)
    joined = top.join(authors, "repo_id", "left").join(pushers, "repo_id", "left")
    return joined.select(
        "repo_name", "pr_count", "author_name", "author_email", "commit_count",
        "commit_author_rank", "pusher_login", "push_count", "pusher_rank",
    ).orderBy(
        F.desc("pr_count"), F.asc("repo_name"), F.asc_nulls_last("commit_author_rank"),
        F.asc_nulls_last("pusher_rank"),
    )


# --------------------------------------------------------------------------- collaborators


def _actor_repo_rows(edges: DataFrame) -> DataFrame:
    """Edge rows per actor and repo: ``actor_login, repo_id, n`` (number of edge rows)."""
    return edges.groupBy("actor_login", "repo_id").agg(F.count(F.lit(1)).alias("n"))


# Members of a repo are paired block by block, with about this many actors in a block.
BLOCK_MEMBERS = 1000


def _in_blocks(rows: DataFrame, block_members: int) -> DataFrame:
    """Rows dealt so that any two members of a repo meet under one ``(repo_id, low, high)``.

    Each member has its ``own`` block and is sent once to every block of the repo, its own included.
    So the pairs of a big repo are spread over as many groups as there are pairs of blocks.
    """
    blocks = rows.groupBy("repo_id").agg(F.count(F.lit(1)).alias("_members")).where(F.col("_members") >= 2)
    dealt = (
        rows.join(blocks.select("repo_id", F.ceil(F.col("_members") / block_members).alias("_blocks")), "repo_id")
        .withColumn("own", F.pmod(F.xxhash64("actor_login"), F.col("_blocks")))
        .withColumn("_with", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_blocks") - 1)))
    )
    return dealt.select(
        "repo_id", "actor_login", "n", "own", F.least("own", "_with").alias("low"), F.greatest("own", "_with").alias("high")
    )


def _pair_join(rows: DataFrame, block_members: int) -> DataFrame:
    """Pairs ``actor_a < actor_b`` on the same repo with their shared count and product sum."""
    dealt = _in_blocks(rows, block_members)
    group = ["repo_id", "low", "high"]
    a = dealt.select(*group, F.col("actor_login").alias("actor_a"), F.col("n").alias("na"), F.col("own").alias("own_a"))
    b = dealt.select(*group, F.col("actor_login").alias("actor_b"), F.col("n").alias("nb"), F.col("own").alias("own_b"))
    # Two members of one block meet wherever that block goes; only its meeting with itself counts.
    once = (F.col("own_a") != F.col("own_b")) | (F.col("low") == F.col("high"))
    return (
        a.join(b, group)
        .where((F.col("actor_a") < F.col("actor_b")) & once)
        .groupBy("actor_a", "actor_b")
        .agg(
            F.count(F.lit(1)).alias("shared_repos"),
            F.sum(F.col("na") * F.col("nb")).alias("combined_contributions"),
        )
    )


def collaborator_pair_stats(
    edges: DataFrame, min_repos: int = 3, block_members: int = BLOCK_MEMBERS
) -> DataFrame:
    """Every unordered pair (``actor_a < actor_b``) sharing at least ``min_repos`` repos.

    ``combined_contributions`` counts joined edge rows: each shared repo adds the product of the
    two actors' edge counts there. The result is exact, and big repos cost little:

    * edges collapse to one row per actor and repo; actors on fewer than ``min_repos`` repos
      cannot form a qualifying pair and are dropped;
    * each actor's ``min_repos - 1`` biggest repos are set aside. Two actors who share enough repos
      share one that neither has set aside, so only those repos are searched for pairs, and a
      repo that is among most members' biggest yields few;
    * for each pair found, the repos set aside by one of the two are looked up in the other's.
      That is the one whose smallest such repo is smaller: all shared repos below it have been counted.
    """
    rows = _actor_repo_rows(edges.where(F.col("actor_login").isNotNull() & F.col("repo_id").isNotNull()))
    aside = max(min_repos, 1) - 1
    if not aside:
        return _pair_join(rows, block_members)
    active = rows.groupBy("actor_login").agg(F.count(F.lit(1)).alias("_repos")).where(F.col("_repos") >= min_repos)
    rows = rows.join(active.select("actor_login"), "actor_login", "left_semi")
    sizes = rows.groupBy("repo_id").agg(F.count(F.lit(1)).alias("_members"))
    rows = rows.join(sizes, "repo_id").withColumn("size", F.struct("_members", "repo_id"))

    biggest = Window.partitionBy("actor_login").orderBy(F.desc("size"))
    tops = (
        rows.withColumn("_rank", F.row_number().over(biggest)).where(F.col("_rank") <= aside)
        .groupBy("actor_login").agg(F.min("size").alias("least"), F.collect_list(F.struct("repo_id", "n")).alias("top"))
    )
    found = _pair_join(
        rows.join(tops.select("actor_login", "least"), "actor_login").where(F.col("size") < F.col("least")).select("actor_login", "repo_id", "n"),
        block_members,
    )
    side = lambda x: tops.select(F.col("actor_login").alias(f"actor_{x}"), F.struct("least", "top").alias(x))
    a_first = F.col("a.least") <= F.col("b.least")
    lookups = (
        found.join(side("a"), "actor_a").join(side("b"), "actor_b")
        .select(
            "actor_a", "actor_b",
            F.when(a_first, F.col("actor_b")).otherwise(F.col("actor_a")).alias("actor_login"),
            F.explode(F.when(a_first, F.col("a.top")).otherwise(F.col("b.top"))).alias("_top"),
        )
        .select("actor_a", "actor_b", "actor_login", F.col("_top.repo_id").alias("repo_id"), F.col("_top.n").alias("_n"))
    )
    others = lookups.join(rows.select("actor_login", "repo_id", "n"), ["actor_login", "repo_id"]).select(
        "actor_a", "actor_b", F.lit(1).cast("bigint").alias("shared_repos"), (F.col("_n") * F.col("n")).alias("combined_contributions")
    )
    return (
        found.unionByName(others)
        .groupBy("actor_a", "actor_b")
        .agg(F.sum("shared_repos").alias("shared_repos"), F.sum("combined_contributions").alias("combined_contributions"))
        .where(F.col("shared_repos") >= min_repos)
    )


def collaborator_pairs(edges: DataFrame, min_repos: int = 3, n: int = 10) -> DataFrame:
    """The ``n`` pairs sharing the most repos (ties: combined count, then the two logins)."""
    return collaborator_pair_stats(edges, min_repos).orderBy(
        F.desc("shared_repos"), F.desc("combined_contributions"), F.asc("actor_a"), F.asc("actor_b")
    ).limit(n)


# Actors of one home repo are numbered in parts of about this many, so that no task sorts them all.
NUMBERED_TOGETHER = 100_000


def _member_words(members: DataFrame) -> DataFrame:
    """Actors with a place in a bitmap: ``actor_login, home, home_size, word, bit``.

    An actor's home is their biggest repo. Each word of 64 bits holds actors of one home, so
    members of a repo mostly share words. A word is known by its home and number.
    """
    sizes = members.groupBy("repo_id").agg(F.count(F.lit(1)).alias("size"))
    homes = members.join(sizes, "repo_id").groupBy("actor_login").agg(F.max(F.struct("size", "repo_id")).alias("_home"))
    parts = F.ceil(F.col("home_size") / NUMBERED_TOGETHER)
    numbered = Window.partitionBy("home", "_part").orderBy("actor_login")
    return (
        homes.select("actor_login", F.col("_home.repo_id").alias("home"), F.col("_home.size").alias("home_size"))
        .withColumn("_part", F.pmod(F.xxhash64("actor_login"), parts))
        .withColumn("_nth", F.row_number().over(numbered) - 1)
        .select(
            "actor_login", "home", "home_size",
            (F.floor(F.col("_nth") / 64) * parts + F.col("_part")).alias("word"),
            F.expr("shiftleft(1L, _nth % 64)").alias("bit"),
        )
    )


def collaborator_degree(edges: DataFrame) -> DataFrame:
    """Repos per contributor and the number of distinct other actors sharing one of them.

    Exact, without forming pairs of actors. Members of a repo are bits in words of 64:

    * all other members of an actor's biggest repo count at once, by that repo's size;
    * the words of their other repos are combined with a bitwise or, and bits of members of the
      biggest repo are cleared before the rest are counted.

    Rows without a login or repo link nobody.
    """
    rows = edges.select("actor_login", "repo_id").distinct()
    members = rows.dropna()
    placed = members.join(_member_words(members), "actor_login")
    words = placed.groupBy("repo_id", "home", "word").agg(F.bit_or("bit").alias("bits"))
    others = placed.where(F.col("repo_id") != F.col("home")).select("actor_login", "repo_id", F.col("home").alias("biggest"))
    met = others.join(words, "repo_id").groupBy("actor_login", "biggest", "home", "word").agg(F.bit_or("bits").alias("bits"))
    counted = words.select(F.col("repo_id").alias("biggest"), "home", "word", F.col("bits").alias("_counted"))
    further = (
        met.join(counted, ["biggest", "home", "word"], "left")
        .groupBy("actor_login")
        .agg(F.sum(F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not(F.coalesce("_counted", F.lit(0).cast("bigint")))))).alias("_further"))
    )
    at_home = placed.where(F.col("repo_id") == F.col("home")).select("actor_login", (F.col("home_size") - 1).alias("_at_home"))
    return (
        rows.groupBy("actor_login").agg(F.count(F.lit(1)).alias("repos"))
        .join(at_home, "actor_login", "left")
        .join(further, "actor_login", "left")
        .select(
            F.col("actor_login").alias("actor"),
            "repos",
            (F.coalesce("_at_home", F.lit(0)) + F.coalesce("_further", F.lit(0))).cast("bigint").alias("collaborators"),
        )
    )


# --------------------------------------------------------------------------- network


def _sorted_names(col: str) -> Column:
    return F.sort_array(F.collect_set(col))


def collaboration_network(edges: DataFrame, seed: str = "tavirook") -> DataFrame:
    """Actors one or two collaboration hops from ``seed``, with the repos that connect them.

    Distance 1: other actors on a repo of the seed; connecting repos are the names of the
    seed's rows there. Distance 2: actors not the seed and not at distance 1 on a repo of a
    distance-1 actor; connecting repos are the names of those distance-1 actors' rows. Each
    frontier is reduced to distinct repos before it is joined back to the edges.
    """
    rows = edges.select("actor_login", "repo_id", "repo_name")
    seed_rows = rows.where(F.col("actor_login") == F.lit(seed)).select("repo_id", "repo_name")
    seed_repos = seed_rows.select("repo_id").distinct()
    d1_rows = rows.join(seed_repos, "repo_id", "left_semi").where(
        F.col("actor_login") != F.lit(seed)
    ).select("actor_login", "repo_id").distinct()
    d1 = d1_rows.join(seed_rows.distinct(), "repo_id").groupBy("actor_login").agg(
        _sorted_names("repo_name").alias("connecting_repos")
    )
    d1_actors = d1_rows.select("actor_login").distinct()
    frontier = rows.join(d1_actors, "actor_login", "left_semi").select(
        "repo_id", "repo_name"
    ).distinct()
    d2_rows = (
        rows.join(frontier.select("repo_id").distinct(), "repo_id", "left_semi")
        .where(F.col("actor_login") != F.lit(seed))
        .join(d1_actors, "actor_login", "left_anti")
        .select("actor_login", "repo_id")
        .distinct()
    )
    d2 = d2_rows.join(frontier, "repo_id").groupBy("actor_login").agg(
        _sorted_names("repo_name").alias("connecting_repos")
    )
    return (
        d1.select(F.col("actor_login").alias("actor"), F.lit(1).alias("distance"), "connecting_repos")
        .unionByName(
            d2.select(F.col("actor_login").alias("actor"), F.lit(2).alias("distance"),
                      "connecting_repos")
        )
        .orderBy("distance", "actor")
    )


def collaboration_network_many_seeds(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """The two-hop network of every login in ``seeds`` (column ``seed``) at once.

    Exactly the rows of :func:`collaboration_network` per seed, with the seed in its own column;
    seeds never influence each other. Every join carries the seed as part of its key.
    """
    seeds = seeds.select("seed").distinct()
    rows = edges.select("actor_login", "repo_id", "repo_name")
    seed_rows = rows.join(seeds, F.col("actor_login") == F.col("seed")).select(
        "seed", "repo_id", "repo_name"
    ).distinct()
    seed_repos = seed_rows.select("seed", "repo_id").distinct()
    d1_rows = (
        rows.select("actor_login", "repo_id")
        .join(seed_repos, "repo_id")
        .where(F.col("actor_login") != F.col("seed"))
        .distinct()
    )
    d1 = d1_rows.join(seed_rows, ["seed", "repo_id"]).groupBy("seed", "actor_login").agg(
        _sorted_names("repo_name").alias("connecting_repos")
    )
    d1_actors = d1_rows.select("seed", "actor_login").distinct()
    frontier = rows.join(d1_actors, "actor_login").select("seed", "repo_id", "repo_name").distinct()
    d2_rows = (
        rows.select("actor_login", "repo_id")
        .join(frontier.select("seed", "repo_id").distinct(), "repo_id")
        .where(F.col("actor_login") != F.col("seed"))
        .join(d1_actors, ["seed", "actor_login"], "left_anti")
        .distinct()
    )
    d2 = d2_rows.join(frontier, ["seed", "repo_id"]).groupBy("seed", "actor_login").agg(
        _sorted_names("repo_name").alias("connecting_repos")
    )
    return d1.select("seed", F.col("actor_login").alias("actor"), F.lit(1).alias("distance"),
                     "connecting_repos").unionByName(
        d2.select("seed", F.col("actor_login").alias("actor"), F.lit(2).alias("distance"),
                  "connecting_repos")
    )


def seeds_frame(spark: SparkSession, seeds: Iterable[str]) -> DataFrame:
    """A one-column DataFrame of seed logins from a parameter list (repeats count once)."""
    return spark.createDataFrame([(s,) for s in sorted(set(seeds))], "seed string")


def network_distances(
    spark: SparkSession, edges: DataFrame, seed: str = "tavirook", max_hops: int | None = None
) -> DataFrame:
    """Hop distance from ``seed`` to every reachable actor (breadth-first over shared repos).

    Each hop expands only repos not expanded before, so a hot repo is joined once. The
    visited set is checkpointed to the shared checkpoint folder every round, which cuts the
    lineage and lets a lost executor's work be recomputed from the last round.
    """
    checkpoint_root(spark)
    members = edges.select("actor_login", "repo_id").distinct()
    visited = members.where(F.col("actor_login") == F.lit(seed)).select(
        "actor_login", F.lit(0).alias("distance")
    ).distinct().checkpoint(eager=True)
    if visited.limit(1).count() == 0:
        return visited.where(F.lit(False)).select(F.col("actor_login").alias("actor"), "distance")
    frontier = visited
    seen_repos = members.limit(0).select("repo_id").checkpoint(eager=True)
    hop = 0
    while max_hops is None or hop < max_hops:
        hop += 1
        repos = (
            members.join(frontier.select("actor_login"), "actor_login", "left_semi")
            .select("repo_id")
            .distinct()
            .join(seen_repos, "repo_id", "left_anti")
            .checkpoint(eager=True)
        )
        if repos.limit(1).count() == 0:
            break
        reached = (
            members.join(repos, "repo_id", "left_semi")
            .select("actor_login")
            .distinct()
            .join(visited.select("actor_login"), "actor_login", "left_anti")
            .select("actor_login", F.lit(hop).alias("distance"))
            .checkpoint(eager=True)
        )
        seen_repos = seen_repos.unionByName(repos).checkpoint(eager=True)
        if reached.limit(1).count() == 0:
            break
        visited = visited.unionByName(reached).checkpoint(eager=True)
        frontier = reached
    return visited.where(F.col("distance") > 0).select(
        F.col("actor_login").alias("actor"), F.col("distance").cast("int").alias("distance")
    )


# --------------------------------------------------------------------------- funnel


def popular_repos(funnel: DataFrame, min_stars: int = 500) -> DataFrame:
    """Repos with at least ``min_stars`` star rows, counted per ``(repo_id, repo_name)``."""
    return (
        funnel.where(F.col("event_type") == "WatchEvent")
        .groupBy("repo_id", "repo_name")
        .agg(F.count(F.lit(1)).alias("total_stars"))
        .where(F.col("total_stars") >= min_stars)
    )


_DAY_MICROS = 86_400_000_000
_HOUR_MICROS = 3_600_000_000


def _first_at_or_after(
    queries: DataFrame, targets: DataFrame, window_micros: int, out: str
) -> DataFrame:
    """For each query row, the earliest target time in ``[t, t + window]`` on the same key.

    A forward as-of join with a tolerance, written as a running window instead of a
    range join: time is cut into buckets at least as wide as the tolerance, each target is
    copied into its own bucket and the previous one, and within ``(repo_id, actor_login,
    bucket)`` a running ``min`` over the rows sorted by descending time finds the next target.
    The bucket splits a busy actor's history, so no key sends all its rows to one task, and
    the running frame is linear in the rows of a bucket.

    ``queries`` carries ``repo_id, actor_login, t`` plus any payload columns; ``targets``
    carries ``repo_id, actor_login, t``.
    """
    width = max(window_micros, _HOUR_MICROS)
    q = queries.withColumn("_bucket", F.floor(F.unix_micros("t") / width)).withColumn(
        "_kind", F.lit(0)
    )
    tb = F.floor(F.unix_micros("t") / width)
    tgt = targets.select(
        "repo_id", "actor_login", "t",
        F.explode(F.array(tb, tb - 1)).alias("_bucket"), F.lit(1).alias("_kind"),
    )
    both = q.unionByName(tgt, allowMissingColumns=True)
    w = (
        Window.partitionBy("repo_id", "actor_login", "_bucket")
        .orderBy(F.desc("t"), F.desc("_kind"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    nxt = F.min(F.when(F.col("_kind") == 1, F.col("t"))).over(w)
    found = both.withColumn("_next", nxt).where(F.col("_kind") == 0)
    limit = F.timestamp_micros(F.unix_micros("t") + F.lit(window_micros))
    return found.withColumn(out, F.when(F.col("_next") <= limit, F.col("_next"))).drop(
        "_next", "_kind", "_bucket"
    )


def funnel_paths(
    funnel: DataFrame, min_stars: int = 500, fork_days: int = 2, pr_days: int = 5
) -> DataFrame:
    """For each star on a popular repo, the first fork by the same person within ``fork_days``
    and the first opened PR within ``pr_days`` after that fork.

    Windows include both ends and are exact elapsed time. Rows of every name of a repo id are
    used. One row per star row: ``repo_id, actor_login, starred_at, forked_at, pr_at``.
    """
    repos = popular_repos(funnel, min_stars).select("repo_id").distinct()
    rows = funnel.join(repos, "repo_id", "left_semi").select(
        "repo_id", "actor_login", "event_type", F.col("occurred_at").alias("t"), "pr_action"
    )
    stars = rows.where(F.col("event_type") == "WatchEvent").select(
        "repo_id", "actor_login", "t", F.col("t").alias("starred_at")
    )
    forks = rows.where(F.col("event_type") == "ForkEvent").select("repo_id", "actor_login", "t")
    prs = rows.where(
        (F.col("event_type") == "PullRequestEvent") & (F.col("pr_action") == "opened")
    ).select("repo_id", "actor_login", "t")
    with_fork = _first_at_or_after(stars, forks, fork_days * _DAY_MICROS, "forked_at")
    forked = with_fork.where(F.col("forked_at").isNotNull()).withColumn("t", F.col("forked_at"))
    with_pr = _first_at_or_after(forked, prs, pr_days * _DAY_MICROS, "pr_at")
    unforked = with_fork.where(F.col("forked_at").isNull()).withColumn(
        "pr_at", F.lit(None).cast("timestamp")
    )
    return with_pr.unionByName(unforked).select(
        "repo_id", "actor_login", "starred_at", "forked_at", "pr_at"
    )


def _percent(numerator: str, denominator: str) -> Column:
    """``100 * a / b`` rounded half up to two decimals, exact in integers; NULL when b is 0."""
    hundredths = F.expr(f"(20000 * {numerator} + {denominator}) div (2 * {denominator})")
    return F.when(
        F.col(denominator) > 0,
        (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("decimal(5,2)"),
    )


def conversion_funnel(
    funnel: DataFrame, min_stars: int = 500, fork_days: int = 2, pr_days: int = 5
) -> DataFrame:
    """Star -> fork -> pull request conversion rates per popular ``(repo_id, repo_name)``.

    The unit is a star row. ``total_stargazers`` counts funnel paths of the repo id over all
    names, so it can exceed ``total_stars`` after a rename. The second rate covers only
    forkers who starred first.
    """
    popular = popular_repos(funnel, min_stars)
    stats = funnel_paths(funnel, min_stars, fork_days, pr_days).groupBy("repo_id").agg(
        F.count(F.lit(1)).alias("total_stargazers"),
        F.count("forked_at").alias("forked_within_2d"),
        F.count("pr_at").alias("pr_within_5d_of_fork"),
    )
    joined = popular.join(stats, "repo_id", "left").select(
        "repo_name",
        F.col("total_stars").cast("bigint").alias("total_stars"),
        F.coalesce(F.col("total_stargazers"), F.lit(0)).cast("bigint").alias("total_stargazers"),
        F.coalesce(F.col("forked_within_2d"), F.lit(0)).cast("bigint").alias("forked_within_2d"),
        F.coalesce(F.col("pr_within_5d_of_fork"), F.lit(0)).cast("bigint")
        .alias("pr_within_5d_of_fork"),
    )
    return joined.select(
        "repo_name",
        "total_stars",
        "total_stargazers",
        "forked_within_2d",
        _percent("forked_within_2d", "total_stargazers").alias("pct_starred_to_fork"),
        "pr_within_5d_of_fork",
        _percent("pr_within_5d_of_fork", "forked_within_2d").alias("pct_fork_to_pr"),
    ).orderBy(F.desc("total_stars"), F.asc("repo_name"))


def approx_distinct_stargazers(funnel: DataFrame, size_bits: int = 14) -> DataFrame:
    """Approximate distinct people who starred each repo id.

    A sketch grows with its repo's stars, up to 2**size_bits slots, so the many small repos stay
    cheap; 14 bits give a standard error under 1%. Sketches skip empty strings, but not their hash.
    """
    sketch = F.hll_sketch_agg(F.xxhash64("actor_login"), size_bits)
    stars = funnel.where(F.col("event_type") == "WatchEvent").groupBy("repo_id").agg(sketch.alias("sketch"))
    return stars.select("repo_id", F.hll_sketch_estimate("sketch").cast("double").alias("approx_stargazers"))
