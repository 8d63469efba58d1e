"""What stored events say about pull requests and the people behind them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devpulse.operators.graph import connected, visit_shares
from devpulse.plans.analytics import collaborator_degree, merged_language_counts


def _earliest(login: str, where: Column) -> Column:
    """The login of the earliest row that meets ``where``; the smallest one at equal times."""
    found = where & F.col(login).isNotNull() & F.col("created_at").isNotNull()
    return F.min(F.when(found, F.struct("created_at", login)))[login]


def pull_request_lifecycles(events: DataFrame) -> DataFrame:
    """Author, merger, state and time to merge of each pull request, from its scattered events.

    A pull request is known by repo id and number, so a renamed repo's stay whole. One that was
    opened before history begins has no ``opened_at``. Without a merge, its last close counts
    unless it was opened or reopened later.
    """
    merged = F.coalesce("pr_merged", F.lit(False))
    at = lambda where: F.when(where, F.col("created_at"))
    action = F.col("pr_action")
    found = events.where((F.col("event_type") == "PullRequestEvent") & F.col("pr_number").isNotNull())
    found = found.groupBy("repo_id", "pr_number").agg(
        _earliest("pr_author_login", F.lit(True)).alias("author"),
        _earliest("actor_login", merged).alias("merger"),
        F.max(merged).alias("merged"),
        F.min(at(action == "opened")).alias("opened_at"),
        F.min(at(merged)).alias("merged_at"),
        F.max(at(action == "closed")).alias("last_closed"),
        F.max(at(action.isin("opened", "reopened"))).alias("last_opened"),
    )
    closed = F.col("last_closed").isNotNull() & ~F.coalesce(F.col("last_opened") > F.col("last_closed"), F.lit(False))
    took = F.unix_micros("merged_at") - F.unix_micros("opened_at")
    return found.select(
        "repo_id",
        "pr_number",
        "author",
        "merger",
        F.when(F.col("merged"), "merged").when(closed, "closed").otherwise("open").alias("state"),
        "opened_at",
        "merged_at",
        (took / F.lit(3_600_000_000)).alias("hours_to_merge"),
    )


def _favourite_languages(events: DataFrame, k: int) -> DataFrame:
    """Up to ``k`` languages of each author, most merges first."""
    rank = F.row_number().over(Window.partitionBy("actor").orderBy(F.desc("merge_count"), "language"))
    best = merged_language_counts(events).withColumn("rank", rank).where(F.col("rank") <= k)
    ranked = F.array_sort(F.collect_list(F.struct("rank", "language")))
    return best.groupBy("actor").agg(ranked["language"].alias("languages"))


def _working_days(events: DataFrame) -> DataFrame:
    """Days on which each person pushed or had a pull request opened, and the longest run of them."""
    pushed = F.when(F.col("event_type") == "PushEvent", F.col("actor_login"))
    opened = (F.col("event_type") == "PullRequestEvent") & (F.col("pr_action") == "opened")
    person = F.coalesce(pushed, F.when(opened, F.col("pr_author_login")))
    days = events.select(person.alias("actor"), F.to_date("created_at").alias("day")).dropna().distinct()
    # Consecutive days keep the same distance to their rank.
    rank = F.row_number().over(Window.partitionBy("actor").orderBy("day"))
    runs = days.withColumn("run", F.date_sub("day", rank)).groupBy("actor", "run").agg(F.count("*").alias("length"))
    return runs.groupBy("actor").agg(F.sum("length").alias("working_days"), F.max("length").alias("longest_streak"))


def developer_profiles(events: DataFrame, contributions: DataFrame, k: int = 3) -> DataFrame:
    """One profile per contributor, to tell sustained work from stars and forks.

    Repos and collaborators, merged pull requests, up to ``k`` languages, days with pushes or
    opened pull requests (UTC), the longest run of such days, and the number of stars and forks.
    """
    merges = events.where((F.col("pr_merged") == F.lit(True)) & F.col("pr_author_login").isNotNull())
    merges = merges.groupBy(F.col("pr_author_login").alias("actor")).agg(F.count("*").alias("merged_prs"))
    interest = events.where(F.col("event_type").isin("WatchEvent", "ForkEvent"))
    interest = interest.groupBy(F.col("actor_login").alias("actor")).agg(F.count("*").alias("interest_events"))
    profiles = collaborator_degree(contributions)
    for part in (merges, _favourite_languages(events, k), _working_days(events), interest):
        profiles = profiles.join(part, "actor", "left")
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)
    return profiles.select(
        "actor",
        "repos",
        "collaborators",
        count("merged_prs"),
        F.coalesce("languages", F.array().cast("array<string>")).alias("languages"),
        count("working_days"),
        count("longest_streak"),
        count("interest_events"),
    )


def contributor_trust(events: DataFrame, follow: float = 0.85) -> DataFrame:
    """Developers ranked by whose pull requests get merged by people whose own work is trusted.

    Who merges someone else's pull request votes for its author; bots, missing logins and
    self-merged work don't count. ``trust`` is a person's share of visits in an endless walk that
    mostly follows votes (see :func:`visit_shares`); ``votes`` and ``voters`` count those they got.
    """
    voter, author = F.col("actor_login"), F.col("pr_author_login")
    merged = (F.col("event_type") == "PullRequestEvent") & F.col("pr_merged") & ~F.col("is_bot")
    votes = events.where(merged & (voter != "") & (author != "") & (voter != author))
    votes = votes.groupBy(voter.alias("voter"), author.alias("author")).agg(F.count("*").alias("n"))
    got = votes.groupBy(F.col("author").alias("person")).agg(F.sum("n").alias("votes"), F.count("*").alias("voters"))
    return visit_shares(votes, follow).join(got, "person", "left").select(
        F.col("person").alias("actor"), F.col("share").alias("trust"),
        F.coalesce("votes", F.lit(0)).alias("votes"), F.coalesce("voters", F.lit(0)).alias("voters"),
    )


# The host's no-reply addresses name the account's number, in newer ones, and its login.
NO_REPLY = r"^(?:([0-9]+)\+)?([^+@]+)@users\.noreply\."
# An address that this many logins push as their own is shared by people and joins none of them.
SHARED_BY = 4


def identity_links(commits: DataFrame, events: DataFrame) -> DataFrame:
    """Pairs of logins, addresses and account numbers that belong to one person, as ``kind:value``.

    - An account number and each login it used, so renamed people stay one.
    - A no-reply address and the account or login it names.
    - Any other address and a login that pushed it itself, if the login stands before the ``@``, or
      if the author's name is one that a no-reply address of the same account has too. A name alone
      joins nobody, and neither does an address that many logins push.
    """
    node = lambda kind, value: F.concat(F.lit(f"{kind}:"), value)
    accounts = events.where("actor_id is not null and actor_login != ''").select(
        node("number", F.col("actor_id").cast("string")).alias("a"), node("login", F.lower("actor_login")).alias("b"))
    authors = commits.where("author_email is not null").select(
        F.lower("author_email").alias("mail"), F.col("author_name").alias("name"), F.lower("pusher_login").alias("pusher")).distinct()
    authors = authors.select("*", F.regexp_extract("mail", NO_REPLY, 1).alias("number"), F.regexp_extract("mail", NO_REPLY, 2).alias("login"))
    named = authors.where("login != ''")
    mail = node("mail", F.col("mail"))
    by_number = named.where("number != ''").select(mail.alias("a"), node("number", F.col("number")).alias("b"))
    by_login = named.where("number = ''").select(mail.alias("a"), node("login", F.col("login")).alias("b"))
    # A number may be missing from the events; its login then stands for it.
    unseen = named.where("number != ''").select(node("number", F.col("number")).alias("a"), node("login", F.col("login")).alias("b"))
    unseen = unseen.join(accounts.select("a").distinct(), "a", "left_anti")

    known = named.select(F.col("login").alias("pusher"), "name").unionByName(
        named.withColumn("a", node("number", F.col("number"))).join(accounts.distinct(), "a").select(
            F.expr("substring(b, instr(b, ':') + 1)").alias("pusher"), "name")
    ).dropna().distinct().withColumn("known", F.lit(True))
    private = authors.where("login = '' and pusher != ''").join(known, ["pusher", "name"], "left")
    private = private.where(F.col("known") | (F.substring_index("mail", "@", 1) == F.col("pusher"))).select("mail", "pusher").distinct()
    shared = private.groupBy("mail").count().where(F.col("count") >= SHARED_BY)
    own = private.join(shared, "mail", "left_anti").select(mail.alias("a"), node("login", F.col("pusher")).alias("b"))
    alone = authors.select(mail.alias("a"), mail.alias("b"))
    return accounts.unionByName(by_number).unionByName(by_login).unionByName(unseen).unionByName(own).unionByName(alone).distinct()


def commit_author_identities(commits: DataFrame, events: DataFrame) -> DataFrame:
    """The addresses, names and logins of each person who wrote commits, one row each.

    ``person`` is the smallest of the person's logins, or of the addresses if no login is known.
    ``kind`` is ``mail``, ``name`` or ``login``; addresses and logins are in lower case.
    ``commits`` counts the person's commits under an address or name, and for logins those that the
    person pushed. Commits without an address are left out, as nothing tells whose they are.
    """
    found = connected(identity_links(commits, events))
    value = F.expr("substring(node, instr(node, ':') + 1)")
    nodes = found.select(
        F.substring_index("node", ":", 1).alias("kind"), value.alias("value"),
        F.expr("substring(component, instr(component, ':') + 1)").alias("person"), "component",
    )
    mails, logins = nodes.where("kind = 'mail'"), nodes.where("kind = 'login'")
    owner = mails.select(F.col("value").alias("mail"), "person", "component")
    pushers = logins.select(F.col("value").alias("pusher"), F.col("component").alias("pushed_by"))
    counted = commits.groupBy(F.lower("author_email").alias("mail"), F.col("author_name").alias("name"), F.lower("pusher_login").alias("pusher")).count()
    written = counted.join(owner, "mail").join(pushers, "pusher", "left")
    said = F.array(
        F.struct(F.lit("mail").alias("kind"), F.col("mail").alias("value")),
        F.struct(F.lit("name").alias("kind"), F.col("name").alias("value")),
        F.struct(F.lit("login").alias("kind"), F.when(F.col("pushed_by") == F.col("component"), F.col("pusher")).alias("value")),
    )
    seen = written.select("person", "count", F.explode(said).alias("s")).select("person", "s.*", "count").where("value is not null")
    others = logins.join(owner.select("component").distinct(), "component", "left_semi").select("person", "kind", "value", F.lit(0).cast("long").alias("count"))
    return seen.unionByName(others).groupBy("person", "kind", "value").agg(F.sum("count").alias("commits"))
