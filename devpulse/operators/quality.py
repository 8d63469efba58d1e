"""Ingest bookkeeping: file ledger, data-quality counts, progress mark and constraint checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.schemas import KNOWN_EVENT_TYPES
from devpulse.sources.archive import (
    STATUS_COMPLETE,
    STATUS_CORRUPT,
    STATUS_TRUNCATED,
    file_name_for_hour,
    hour_calendar,
)
from devpulse.sources.windows import WINDOW_END, WINDOW_START

# Ledger status of a file from its archive status.
LEDGER_STATUS = {STATUS_COMPLETE: "done", STATUS_TRUNCATED: "partial", STATUS_CORRUPT: "failed"}



def _ledger_status(status):
    expr = F.lit(None).cast("string")
    for archive_status, ledger_status in LEDGER_STATUS.items():
        expr = F.when(status == archive_status, ledger_status).otherwise(expr)
    return expr


def valid_counts(validated: DataFrame) -> DataFrame:
    """Accepted lines per file: ``path, valid_events``."""
    return validated.groupBy("path").agg(
        F.count_if(F.col("reject_stage").isNull()).alias("valid_events")
    )


def file_ledger(audit: DataFrame, validated: DataFrame) -> DataFrame:
    """One ledger row per archive file: ``filename, sim_hour, event_count, status``.

    ``event_count`` counts accepted lines, duplicates included; the status is ``done`` for a
    complete file, ``partial`` for a truncated one and ``failed`` for a corrupt one.
    """
    counts = valid_counts(validated)
    return audit.join(counts, "path", "left").select(
        F.col("path").alias("filename"),
        F.col("file_hour").alias("sim_hour"),
        F.coalesce(F.col("valid_events"), F.lit(0)).cast("int").alias("event_count"),
        _ledger_status(F.col("status")).alias("status"),
    )


METRIC_COLUMNS = (
    "partial_gzip_files",
    "json_parse_errors",
    "validation_errors",
    "valid_events",
    "unknown_event_types",
    "normalization_errors",
    "commit_rows",
)


def per_file_metrics(audit: DataFrame, flagged: DataFrame, commits: DataFrame) -> DataFrame:
    """Data-quality and volume counts per archive file (no total row).

    ``flagged`` holds every salvaged line with ``reject_stage`` and ``fell_back`` (see
    :func:`devpulse.operators.parse.validate_envelope`); ``commits`` the extracted commit rows.
    Counts are of attempted rows, duplicates included; blank lines are not lines.
    """
    stage = F.col("reject_stage")
    ok = stage.isNull()
    line_stats = flagged.groupBy("path").agg(
        F.count_if(stage == "parse").alias("json_parse_errors"),
        F.count_if(stage == "validation").alias("validation_errors"),
        F.count_if(ok).alias("valid_events"),
        F.count_if(ok & ~F.col("event_type").isin(*KNOWN_EVENT_TYPES)).alias("unknown_event_types"),
        F.count_if(ok & F.col("fell_back")).alias("normalization_errors"),
    )
    commit_stats = commits.groupBy("path").agg(F.count(F.lit(1)).alias("commit_rows"))
    return (
        audit.select("path", "status")
        .join(line_stats, "path", "left")
        .join(commit_stats, "path", "left")
        .select(
            "path",
            F.when(F.col("status") == STATUS_COMPLETE, 0).otherwise(1).cast("bigint")
            .alias("partial_gzip_files"),
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in METRIC_COLUMNS[1:]],
        )
    )


def with_total(per_file: DataFrame) -> DataFrame:
    """Per-file metric rows plus one total row with ``path`` NULL that sums all files."""
    total = per_file.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in METRIC_COLUMNS]
    ).select(F.lit(None).cast("string").alias("path"), *METRIC_COLUMNS)
    return per_file.select("path", *METRIC_COLUMNS).unionByName(total)


def ingest_metrics(audit: DataFrame, flagged: DataFrame, commits: DataFrame) -> DataFrame:
    """Per-file data-quality and volume counts plus one total row (``path`` NULL)."""
    return with_total(per_file_metrics(audit, flagged, commits))


def done_hours(ledger: DataFrame) -> DataFrame:
    """Hours with at least one ledger row whose status is ``done``."""
    return ledger.where(F.col("status") == "done").select(F.col("sim_hour").alias("hour")).distinct()


def pending_hours(
    spark: SparkSession,
    ledger: DataFrame,
    start: str = WINDOW_START,
    end: str = WINDOW_END,
    now: str = WINDOW_END,
) -> DataFrame:
    """Closed hours of the window (``hour + 1h <= now``) that the ledger does not list as done."""
    calendar = hour_calendar(spark, start, end)
    closed = calendar.where(
        F.col("hour") + F.expr("INTERVAL 1 HOUR") <= F.to_timestamp(F.lit(now))
    )
    return closed.join(done_hours(ledger), "hour", "left_anti").select("hour", "file_name")


def next_pending_file(
    spark: SparkSession,
    ledger: DataFrame,
    start: str = WINDOW_START,
    end: str = WINDOW_END,
    now: str = WINDOW_END,
) -> DataFrame:
    """The earliest pending hour and its file name; no row when nothing is pending."""
    return pending_hours(spark, ledger, start, end, now).orderBy("hour").limit(1)


def high_water_mark(
    spark: SparkSession, ledger: DataFrame, start: str = WINDOW_START, end: str = WINDOW_END
) -> DataFrame:
    """The last window hour with no gap before it, and the next file to fetch.

    ``mark`` is NULL when the first hour is not done; ``next_file_name`` is the file of
    ``mark + 1h`` (or of the first hour), NULL once the mark reaches the last window hour.
    Appending ledger rows can only add done hours, so the mark never moves backwards.
    """
    calendar = hour_calendar(spark, start, end)
    marked = calendar.join(
        done_hours(ledger).withColumn("done", F.lit(True)), "hour", "left"
    )
    summary = marked.agg(
        F.min(F.when(F.col("done").isNull(), F.col("hour"))).alias("first_gap"),
        F.min("hour").alias("first_hour"),
        F.max("hour").alias("last_hour"),
    )
    one_hour = F.expr("INTERVAL 1 HOUR")
    mark = (
        F.when(F.col("first_gap").isNull(), F.col("last_hour"))
        .when(F.col("first_gap") > F.col("first_hour"), F.col("first_gap") - one_hour)
    )
    next_hour = F.when(F.col("mark").isNull(), F.col("first_hour")).when(
        F.col("mark") < F.col("last_hour"), F.col("mark") + one_hour
    )
    return summary.select(mark.alias("mark"), "first_hour", "last_hour").select(
        "mark", file_name_for_hour(next_hour).alias("next_file_name")
    )


def ingest_status(
    mark: DataFrame, ledger: DataFrame, audit: DataFrame, metrics: DataFrame
) -> DataFrame:
    """One status row: progress mark, files ingested, the last file's events and data quality.

    ``mark`` is a :func:`high_water_mark` row, ``ledger`` the ledger rows of landed files,
    ``audit`` their statuses with landing times, ``metrics`` :func:`ingest_metrics` rows. The
    parts are one-row aggregates stacked and folded with ``max``, so no join is needed.
    """
    done = ledger.where(F.col("status") == "done").join(
        audit.select(F.col("path").alias("filename"), "modification_time"), "filename"
    )
    files = done.agg(
        F.count(F.lit(1)).cast("bigint").alias("files_ingested"),
        F.max_by("event_count", F.struct("modification_time", "filename")).cast("int")
        .alias("last_file_event_count"),
    )
    totals = metrics.where(F.col("path").isNull()).select(*METRIC_COLUMNS)
    stacked = mark.unionByName(files, allowMissingColumns=True).unionByName(
        totals, allowMissingColumns=True
    )
    columns = ["mark", "next_file_name", "files_ingested", "last_file_event_count", *METRIC_COLUMNS]
    return stacked.agg(*[F.max(c).alias(c) for c in columns])


def lake_status(mark: DataFrame, ledger: DataFrame, ingested: DataFrame, metrics: DataFrame, report: DataFrame) -> DataFrame:
    """One status row of a lake, from what its batches stored; no archive file is opened.

    ``mark`` is a :func:`high_water_mark` row over the whole ``ledger``. ``ingested``, ``metrics``
    and ``report`` are the rows that the lake's own batches wrote, one for each file. Files of
    stored history count as ingested, but have no metrics.
    """
    files = ledger.where(F.col("status") == "done").agg(F.count_distinct("filename").alias("files_ingested"))
    landed = metrics.select(F.col("path").alias("filename"), "modification_time")
    last = ingested.where(F.col("status") == "done").join(landed, "filename").agg(
        F.max_by("event_count", F.struct("modification_time", "sim_hour", "filename")).cast("int").alias("last_file_event_count")
    )
    totals = metrics.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in METRIC_COLUMNS])
    inserted = report.agg(F.coalesce(F.sum("new_events"), F.lit(0)).alias("inserted_events"))
    stacked = mark
    for part in (files, last, totals, inserted):
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])


def constraint_violations(
    events: DataFrame,
    commits: DataFrame,
    contributions: DataFrame,
    funnel: DataFrame,
    ledger: DataFrame,
) -> DataFrame:
    """Count rows that break the stored tables' keys, not-null columns and commit reference.

    One row per ``(table_name, check_name)`` with ``violations``, zero counts included. Key
    checks count rows beyond the first per key value.
    """

    def key_excess(df: DataFrame, key: list[str]) -> DataFrame:
        grouped = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
        return grouped.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("violations"))

    def nulls(df: DataFrame, cols: list[str]) -> DataFrame:
        any_null = F.lit(False)
        for c in cols:
            any_null = any_null | F.col(c).isNull()
        return df.agg(F.count_if(any_null).alias("violations"))

    checks = [
        ("gh_events", "key", key_excess(events, ["event_id"])),
        ("gh_events", "not_null", nulls(events, ["event_id", "event_type", "created_at",
                                                 "actor_login", "is_bot", "repo_id", "repo_name",
                                                 "raw_payload"])),
        ("push_commits", "key",
         key_excess(commits.where(F.col("sha").isNotNull()), ["event_id", "sha"])),
        ("push_commits", "not_null", nulls(commits, ["event_id", "repo_id", "repo_name",
                                                     "pusher_login", "forced", "pushed_at"])),
        ("push_commits", "event_ref",
         commits.join(events.select("event_id"), "event_id", "left_anti")
         .agg(F.count(F.lit(1)).alias("violations"))),
        ("actor_repo_contributions", "key",
         key_excess(contributions, ["actor_login", "repo_id", "contribution_type"])),
        ("actor_repo_contributions", "not_null", nulls(contributions, contributions.columns)),
        ("funnel_events", "key",
         key_excess(funnel, ["actor_login", "repo_id", "event_type", "occurred_at"])),
        ("funnel_events", "not_null",
         nulls(funnel, [c for c in funnel.columns if c != "pr_action"])),
        ("pipeline_files", "key", key_excess(ledger, ["filename"])),
        ("pipeline_files", "not_null", nulls(ledger, ledger.columns)),
    ]
    parts = [
        result.select(
            F.lit(table).alias("table_name"),
            F.lit(check).alias("check_name"),
            F.col("violations").cast("bigint").alias("violations"),
        )
        for table, check, result in checks
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
