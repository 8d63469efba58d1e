"""Jobs over a folder of the project's tables, one per question or ingest step.

Every job takes a Spark session and the folder holding the tables (``landed_files``,
``gh_events``, ``push_commits``, ``actor_repo_contributions``, ``funnel_events``,
``pipeline_files``, ``bot_patterns``, each as ``<name>.parquet``) and returns a lazy DataFrame.
Jobs that write tables (ingest, merges, streams) write below the shared checkpoint folder of
the session (``spark.checkpoint.dir``) and return the written table read back.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.functions.bots import flag_bots as flag_bot_logins
from devpulse.functions.bots import load_bot_patterns
from devpulse.functions.json import as_string, integer, vget
from devpulse.operators import dedup, normalize, parse, quality
from devpulse.operators.normalize import Edge, EventRule
from devpulse.plans import analytics, people, rederive, reports
from devpulse.plans.ingest import ingest_files
from devpulse.plans.stages import ArchiveStages
from devpulse.schemas import EVENT_COLUMNS
from devpulse.session import configure_session, work_dir
from devpulse.sources import archive
from devpulse.sources import lake as lk
from devpulse.sources.clustered import CLUSTERINGS, ClusteredTables
from devpulse.sources.lake import Lake, read_table
from devpulse.sources.windows import WINDOW_END, WINDOW_START
from devpulse.streaming.ingest import landed_table_stream, stream_ingest as start_stream

DEFAULT_SEED = "tavirook"
DEFAULT_SEEDS = ("tavirook", "quenby-ml", "Oskarpelt", "nadrel-botanik", "wynn-ostrava")

# --------------------------------------------------------------------------- inputs


def landed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_files")


def bot_patterns(spark: SparkSession, root: str) -> list[str]:
    return load_bot_patterns(read_table(spark, root, "bot_patterns"))


def stages(spark: SparkSession, root: str, rules: Iterable[EventRule] | None = None) -> ArchiveStages:
    """Every stage over all landed archive files of the folder, lines checked once."""
    return ArchiveStages(landed(spark, root), bot_patterns(spark, root), rules).materialize()


def _lineage_free(df: DataFrame) -> DataFrame:
    return df.drop("modification_time", "file_hour")


# --------------------------------------------------------------------------- archive files


def archive_scan(spark: SparkSession, root: str) -> DataFrame:
    return archive.archive_scan(landed(spark, root))


def archive_salvage(spark: SparkSession, root: str) -> DataFrame:
    return archive.archive_salvage(landed(spark, root))


def archive_audit(spark: SparkSession, root: str) -> DataFrame:
    return archive.archive_audit(landed(spark, root))


def parse_file_hours(spark: SparkSession, root: str) -> DataFrame:
    return archive.parse_file_hours(landed(spark, root))


def parse_lines(spark: SparkSession, root: str) -> DataFrame:
    return stages(spark, root).parsed.select("path", "line_no", "reject_reason", "json_kind")


def validate_envelope(spark: SparkSession, root: str) -> DataFrame:
    return parse.envelope_report(stages(spark, root).validated)


def rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    return stages(spark, root).rejected


def file_ledger(spark: SparkSession, root: str) -> DataFrame:
    return stages(spark, root).ledger


def ingest_metrics(spark: SparkSession, root: str) -> DataFrame:
    return stages(spark, root).metrics


# --------------------------------------------------------------------------- progress


def _stored_ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pipeline_files")


def pending_hours(
    spark: SparkSession, root: str, start: str = WINDOW_START, end: str = WINDOW_END,
    now: str = WINDOW_END,
) -> DataFrame:
    return quality.pending_hours(spark, _stored_ledger(spark, root), start, end, now)


def next_pending_file(
    spark: SparkSession, root: str, start: str = WINDOW_START, end: str = WINDOW_END,
    now: str = WINDOW_END,
) -> DataFrame:
    return quality.next_pending_file(spark, _stored_ledger(spark, root), start, end, now)


def _full_ledger(spark: SparkSession, root: str, st: ArchiveStages) -> DataFrame:
    """Stored ledger rows plus the ledger rows the landed files would add."""
    stored = _stored_ledger(spark, root).select("filename", "sim_hour", "status")
    return stored.unionByName(st.ledger.select("filename", "sim_hour", "status"))


def high_water_mark(
    spark: SparkSession, root: str, start: str = WINDOW_START, end: str = WINDOW_END
) -> DataFrame:
    st = stages(spark, root)
    return quality.high_water_mark(spark, _full_ledger(spark, root, st), start, end)


def ingest_status(
    spark: SparkSession, root: str, start: str = WINDOW_START, end: str = WINDOW_END
) -> DataFrame:
    st = stages(spark, root)
    mark = quality.high_water_mark(spark, _full_ledger(spark, root, st), start, end)
    return quality.ingest_status(mark, st.ledger, st.audit, st.metrics)


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.constraint_violations(
        read_table(spark, root, "gh_events"),
        read_table(spark, root, "push_commits"),
        read_table(spark, root, "actor_repo_contributions"),
        read_table(spark, root, "funnel_events"),
        read_table(spark, root, "pipeline_files"),
    )


# --------------------------------------------------------------------------- normalisation


def normalize_events(spark: SparkSession, root: str) -> DataFrame:
    return stages(spark, root).normalized.select("path", "line_no", *EVENT_COLUMNS)


def pull_request_fields(spark: SparkSession, root: str) -> DataFrame:
    return normalize.pull_request_fields(stages(spark, root).valid)


def fork_fields(spark: SparkSession, root: str) -> DataFrame:
    return normalize.fork_fields(stages(spark, root).valid)


def extract_push_commits(spark: SparkSession, root: str) -> DataFrame:
    return _lineage_free(stages(spark, root).commits)


def pr_contributions(spark: SparkSession, root: str) -> DataFrame:
    return _lineage_free(normalize.pr_contributions(stages(spark, root).valid))


def push_contributions(spark: SparkSession, root: str) -> DataFrame:
    return _lineage_free(normalize.push_contributions(stages(spark, root).valid))


def extract_funnel_events(spark: SparkSession, root: str) -> DataFrame:
    return _lineage_free(stages(spark, root).funnel)


def unknown_events(spark: SparkSession, root: str) -> DataFrame:
    return normalize.unknown_events(stages(spark, root).valid)


def normalization_fallback(spark: SparkSession, root: str) -> DataFrame:
    return normalize.normalization_fallback(stages(spark, root).valid)


def flag_bots(spark: SparkSession, root: str) -> DataFrame:
    st = stages(spark, root)
    return flag_bot_logins(st.valid, st.bot_patterns)


def issue_rules() -> list[EventRule]:
    """Example user rules: issue and issue-comment authors become ``issue_author`` edges,
    and issue events gain an ``issue_action`` column; the last rule for a type wins."""
    action = as_string(vget(F.col("payload"), "$.action"))
    login = F.when(F.col("actor_login") != "", F.col("actor_login"))
    return [
        EventRule("IssuesEvent", columns={"issue_action": action}),
        # A later rule for the same type replaces the earlier one.
        EventRule(
            "IssuesEvent", columns={"issue_action": action}, edges=(Edge(login, "issue_author"),)
        ),
        EventRule("IssueCommentEvent", edges=(Edge(login, "issue_author"),)),
    ]


def custom_event_rules(spark: SparkSession, root: str) -> DataFrame:
    """Normalised events with user rules folded in (see :func:`issue_rules`)."""
    st = stages(spark, root, rules=issue_rules())
    return st.normalized.select("path", "line_no", *EVENT_COLUMNS, "issue_action")


def custom_rule_edges(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated contribution edges under the same user rules, issue authors included."""
    st = stages(spark, root, rules=issue_rules())
    return dedup.dedup_contributions(st.edges).select(
        "actor_login", "repo_id", "contribution_type", "repo_name", "first_contributed"
    )


def project_rules() -> list[EventRule]:
    """Example rules that add typed columns: an issue's action and number, and a release's tag."""
    field = lambda path: vget(F.col("payload"), path)
    return [
        EventRule("IssuesEvent", columns={
            "issue_action": as_string(field("$.action")), "issue_number": integer(field("$.issue.number")),
        }),
        EventRule("ReleaseEvent", columns={"release_tag": as_string(field("$.release.tag_name"))}),
    ]


def custom_rule_columns(
    spark: SparkSession, root: str, rules: Sequence[EventRule] | None = None, lake_root: str | None = None
) -> DataFrame:
    """Ingest the window's files with rules that add event columns; read those back from the lake."""
    lake = Lake(spark, lake_root or work_dir(spark, "rule-columns"))
    ingest_files(lake, landed(spark, root), bot_patterns(spark, root), rules=project_rules() if rules is None else rules)
    events = lake.table(lk.EVENTS)
    return events.select("event_id", "event_type", *dedup.added_columns(events))


# --------------------------------------------------------------------------- deduplication


def dedup_events(spark: SparkSession, root: str) -> DataFrame:
    return stages(spark, root).events_table().select(*EVENT_COLUMNS, "path", "line_no")


def dedup_commits(spark: SparkSession, root: str) -> DataFrame:
    return stages(spark, root).commits_table().select(
        "event_id", "sha", "commit_pos", "repo_id", "repo_name", "pusher_login", "author_name",
        "author_email", "forced", "pushed_at",
    )


def dedup_contributions(spark: SparkSession, root: str) -> DataFrame:
    return stages(spark, root).contributions_table().select(
        "actor_login", "repo_id", "contribution_type", "repo_name", "first_contributed"
    )


def dedup_funnel(spark: SparkSession, root: str) -> DataFrame:
    return stages(spark, root).funnel_table().select(
        "actor_login", "repo_id", "event_type", "occurred_at", "repo_name", "pr_action"
    )


def conflicting_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return dedup.conflicting_duplicates(stages(spark, root).normalized)


def late_events(spark: SparkSession, root: str) -> DataFrame:
    return dedup.late_events(stages(spark, root).events_table())


# --------------------------------------------------------------------------- stored events


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "gh_events")


def payload_fields(
    spark: SparkSession, root: str, paths: Sequence[str] = reports.DEFAULT_PAYLOAD_PATHS
) -> DataFrame:
    return reports.payload_fields(_events(spark, root), paths)


def payload_key_inventory(spark: SparkSession, root: str) -> DataFrame:
    return reports.payload_key_inventory(_events(spark, root))


def repo_renames(spark: SparkSession, root: str) -> DataFrame:
    return reports.repo_renames(_events(spark, root))


# --------------------------------------------------------------------------- ingest into a lake


def _lake_events(lake: Lake) -> DataFrame:
    return lake.table(lk.EVENTS).select(*EVENT_COLUMNS)


def ingest_archive_batch(
    spark: SparkSession, root: str, lake_root: str | None = None,
    start: str = WINDOW_START, end: str = WINDOW_END,
) -> DataFrame:
    """Ingest the window's landed files into a new lake (or ``lake_root``); return its events."""
    lake = Lake(spark, lake_root or work_dir(spark, "batch"))
    ingest_files(lake, landed(spark, root), bot_patterns(spark, root), start, end)
    return _lake_events(lake)


def _history_lake(spark: SparkSession, root: str, lake_root: str | None, name: str) -> Lake:
    """A lake over the folder's stored tables with the window's landed files ingested."""
    lake = Lake(spark, lake_root or work_dir(spark, name), history=root)
    ingest_files(lake, landed(spark, root), bot_patterns(spark, root))
    return lake


def merge_events_history(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    return _lake_events(_history_lake(spark, root, lake_root, "merge-events"))


def merge_commits_history(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    lake = _history_lake(spark, root, lake_root, "merge-commits")
    return lake.table(lk.COMMITS).drop("commit_pos")


def merge_contributions_history(
    spark: SparkSession, root: str, lake_root: str | None = None
) -> DataFrame:
    return _history_lake(spark, root, lake_root, "merge-edges").table(lk.CONTRIBUTIONS)


def merge_funnel_history(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    return _history_lake(spark, root, lake_root, "merge-funnel").table(lk.FUNNEL)


def late_file_backfill(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Per in-scope file: status, accepted lines and events new to the stored history."""
    return _history_lake(spark, root, lake_root, "backfill").table(lk.FILE_REPORT)


def lake_status(
    spark: SparkSession, root: str, start: str = WINDOW_START, end: str = WINDOW_END, lake: Lake | None = None
) -> DataFrame:
    """Status of a lake from its stored tables; without one, the window's files are ingested into a new lake first."""
    if lake is None:
        lake = Lake(spark, work_dir(spark, "status"), history=root)
        ingest_files(lake, landed(spark, root), bot_patterns(spark, root), start, end)
    ledger = lake.table(lk.LEDGER)
    mark = quality.high_water_mark(spark, ledger, start, end)
    return quality.lake_status(mark, ledger, *[lake.batch_rows(name) for name in (lk.LEDGER, lk.METRICS, lk.FILE_REPORT)])


def rederive_history(spark: SparkSession, root: str, out: str | None = None, patterns: Sequence[str] | None = None) -> DataFrame:
    """Derive the stored tables again from stored payloads, and count what differs."""
    tables = {name: read_table(spark, root, name) for name in (lk.EVENTS, lk.COMMITS, lk.CONTRIBUTIONS, lk.FUNNEL)}
    known = bot_patterns(spark, root) if patterns is None else patterns
    return rederive.rederive_history(tables, out or work_dir(spark, "rederived"), known)


def compact_lake(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rewrite the stored tables by day, repo and person; return what each day holds."""
    tables = ClusteredTables(spark, out or work_dir(spark, "clustered"))
    tables.rewrite({name: read_table(spark, root, name) for name in CLUSTERINGS})
    return tables.by_day()


def _landed_glob(root: str) -> str:
    # A file stream needs a folder or a glob; the bracket keeps the glob to this one table.
    return f"{root.rstrip('/')}/landed_files.parque[t]"


def stream_ingest(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Run the ingest stream over the folder's landed objects until all are processed."""
    base = lake_root or work_dir(spark, "stream")
    lake = Lake(spark, f"{base}/lake")
    query = start_stream(
        landed_table_stream(spark, _landed_glob(root)), lake, bot_patterns(spark, root),
        f"{base}/checkpoint",
    )
    query.awaitTermination()
    return _lake_events(lake)


def stream_replay(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Run the stream, then again with its checkpoint discarded (everything redelivered).

    The second run finds every file in the ledger and adds nothing, so the tables equal one
    clean run.
    """
    base = lake_root or work_dir(spark, "replay")
    lake = Lake(spark, f"{base}/lake")
    patterns = bot_patterns(spark, root)
    for attempt in ("first", "redelivery"):
        query = start_stream(
            landed_table_stream(spark, _landed_glob(root)), lake, patterns,
            f"{base}/checkpoint-{attempt}",
        )
        query.awaitTermination()
    return _lake_events(lake)


# --------------------------------------------------------------------------- analyst questions


def _contributions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "actor_repo_contributions")


def _funnel(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "funnel_events")


def _commits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "push_commits")


def top_languages(spark: SparkSession, root: str, min_merged: int = 10, k: int = 3) -> DataFrame:
    return analytics.top_languages(_events(spark, root), min_merged, k)


def merged_language_counts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.merged_language_counts(_events(spark, root))


def top_pr_repos(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    return analytics.top_pr_repos(_events(spark, root), n)


def top_commit_authors(spark: SparkSession, root: str, n: int = 50, k: int = 5) -> DataFrame:
    return analytics.top_commit_authors(_events(spark, root), _commits(spark, root), n, k)


def top_pushers(spark: SparkSession, root: str, n: int = 50, k: int = 5) -> DataFrame:
    return analytics.top_pushers(_events(spark, root), _commits(spark, root), n, k)


def authors_vs_pushers(spark: SparkSession, root: str, n: int = 50, k: int = 5) -> DataFrame:
    return analytics.authors_vs_pushers(_events(spark, root), _commits(spark, root), n, k)


def collaborator_pair_stats(spark: SparkSession, root: str, min_repos: int = 3) -> DataFrame:
    return analytics.collaborator_pair_stats(_contributions(spark, root), min_repos)


def collaborator_pairs(spark: SparkSession, root: str, min_repos: int = 3, n: int = 10) -> DataFrame:
    return analytics.collaborator_pairs(_contributions(spark, root), min_repos, n)


def collaborator_degree(spark: SparkSession, root: str) -> DataFrame:
    return analytics.collaborator_degree(_contributions(spark, root))


def collaboration_network(spark: SparkSession, root: str, seed: str = DEFAULT_SEED) -> DataFrame:
    return analytics.collaboration_network(_contributions(spark, root), seed)


def collaboration_network_many_seeds(
    spark: SparkSession, root: str, seeds: Sequence[str] = DEFAULT_SEEDS
) -> DataFrame:
    return analytics.collaboration_network_many_seeds(
        _contributions(spark, root), analytics.seeds_frame(spark, seeds)
    )


def network_distances(
    spark: SparkSession, root: str, seed: str = DEFAULT_SEED, max_hops: int | None = None
) -> DataFrame:
    return analytics.network_distances(spark, _contributions(spark, root), seed, max_hops)


def popular_repos(spark: SparkSession, root: str, min_stars: int = 500) -> DataFrame:
    return analytics.popular_repos(_funnel(spark, root), min_stars)


def funnel_paths(
    spark: SparkSession, root: str, min_stars: int = 500, fork_days: int = 2, pr_days: int = 5
) -> DataFrame:
    return analytics.funnel_paths(_funnel(spark, root), min_stars, fork_days, pr_days)


def conversion_funnel(
    spark: SparkSession, root: str, min_stars: int = 500, fork_days: int = 2, pr_days: int = 5
) -> DataFrame:
    return analytics.conversion_funnel(_funnel(spark, root), min_stars, fork_days, pr_days)


def approx_distinct_stargazers(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_distinct_stargazers(_funnel(spark, root))


def pull_request_lifecycles(spark: SparkSession, root: str) -> DataFrame:
    return people.pull_request_lifecycles(_events(spark, root))


def developer_profiles(spark: SparkSession, root: str) -> DataFrame:
    return people.developer_profiles(_events(spark, root), _contributions(spark, root))


def contributor_trust(spark: SparkSession, root: str) -> DataFrame:
    return people.contributor_trust(_events(spark, root))


def commit_author_identities(spark: SparkSession, root: str) -> DataFrame:
    return people.commit_author_identities(_commits(spark, root), _events(spark, root))


# The five analyst questions by name, each over the folder's stored tables.
ANALYST_QUESTIONS = {
    "top_languages": top_languages,
    "authors_vs_pushers": authors_vs_pushers,
    "collaborator_pairs": collaborator_pairs,
    "conversion_funnel": conversion_funnel,
    "collaboration_network": collaboration_network,
}


def run_analyst_query(spark: SparkSession, root: str, name: str, **params) -> DataFrame:
    """Run one analyst question by name with keyword parameters."""
    configure_session(spark)
    if name not in ANALYST_QUESTIONS:
        raise KeyError(f"unknown question {name!r}; known: {sorted(ANALYST_QUESTIONS)}")
    return ANALYST_QUESTIONS[name](spark, root, **params)


def run_analyst_queries(
    spark: SparkSession, root: str, params: dict[str, dict] | None = None
) -> DataFrame:
    """Rows of all five questions: the question's name and each row as a JSON object.

    ``params`` holds keyword parameters by question; the others run with their defaults.
    """
    parts = [
        run_analyst_query(spark, root, name, **(params or {}).get(name, {})).select(
            F.lit(name).alias("question"), F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row")
        )
        for name in ANALYST_QUESTIONS
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
