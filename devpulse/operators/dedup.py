"""First-arrival deduplication of the four ingested tables.

Arrival order is files by landing time, then file hour, then path, and rows of a file by line
number (then commit position). The first row to arrive wins, even when a later copy carries an
earlier time or other content.

The primitive is ``groupBy(key).agg(min_by(struct(values), struct(order)))``: Spark aggregates
partially on the map side, so a key repeated many times (a replayed hour, a hot event) is
reduced to one row per task before the shuffle and no group is ever materialised whole. A
window ``row_number`` would instead ship every copy of a hot key to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.schemas import (
    ARRIVAL_ORDER,
    COMMIT_COLUMNS,
    CONTRIBUTION_COLUMNS,
    EVENT_COLUMNS,
    FUNNEL_COLUMNS,
)


def first_arrival(
    df: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """One row per ``key`` holding ``columns`` of the row that is first in ``order``."""
    order_cols = [c for c in order if c in df.columns]
    values = [c for c in columns if c not in key]
    winner = F.min_by(F.struct(*values), F.struct(*order_cols)).alias("_winner")
    return df.groupBy(*key).agg(winner).select(*key, "_winner.*")


def added_columns(events: DataFrame) -> list[str]:
    """Columns of normalised events that user rules added."""
    return [c for c in events.columns if c not in (*EVENT_COLUMNS, *ARRIVAL_ORDER)]


def dedup_events(normalized: DataFrame) -> DataFrame:
    """One row per distinct ``event_id`` with the winning copy's columns plus its path and line."""
    return first_arrival(
        normalized,
        ["event_id"],
        [*EVENT_COLUMNS, *added_columns(normalized), "path", "line_no", "file_hour", "modification_time"],
    )


def dedup_commits(commits: DataFrame) -> DataFrame:
    """Commits deduplicated on ``(event_id, sha)``; commits without a sha on position.

    The same sha twice in one push gives one row while the same sha in two pushes stays twice.
    NULL-sha commits are keyed by ``(event_id, commit_pos)`` so a replay adds none.
    """
    keyed = commits.withColumn(
        "_pos_key", F.when(F.col("sha").isNull(), F.col("commit_pos"))
    )
    columns = [*COMMIT_COLUMNS, "commit_pos", "modification_time", "file_hour", "path", "line_no"]
    return first_arrival(keyed, ["event_id", "sha", "_pos_key"], columns).drop("_pos_key")


def dedup_contributions(edges: DataFrame) -> DataFrame:
    """One edge per ``(actor_login, repo_id, contribution_type)``; name and time of the first arrival."""
    return first_arrival(
        edges, ["actor_login", "repo_id", "contribution_type"], [*CONTRIBUTION_COLUMNS,
                                                                  "modification_time", "file_hour"]
    )


def dedup_funnel(funnel: DataFrame) -> DataFrame:
    """One row per ``(actor_login, repo_id, event_type, occurred_at)``; name and action of the first arrival."""
    return first_arrival(
        funnel, ["actor_login", "repo_id", "event_type", "occurred_at"], [*FUNNEL_COLUMNS,
                                                                          "modification_time",
                                                                          "file_hour"]
    )


# A JSON string, a number, or whatever stands between them.
_JSON_TOKEN = r'"(?:[^"\\]++|\\.)*+"|-?[0-9][0-9.eE+-]*|[^"0-9-]+'


def same_numbers(json: Column) -> Column:
    """JSON text with every number spelt by its value, so that ``1``, ``1.0`` and ``1e0`` agree.

    A number becomes its decimal and its double: the first tells long integers apart, the second
    very large and very small values.
    """
    def respelt(token: Column) -> Column:
        double = token.try_cast("double") + F.lit(0.0)  # no negative zero
        value = F.concat_ws("/", token.try_cast("decimal(38,10)").cast("string"), double.cast("string"))
        return F.when(token.rlike("^-?[0-9]"), value).otherwise(token)

    return F.array_join(F.transform(F.regexp_extract_all(json, F.lit(_JSON_TOKEN), F.lit(0)), respelt), "")


def conflicting_duplicates(normalized: DataFrame) -> DataFrame:
    """Event ids delivered more than once with differing content, and which copy won.

    ``raw_payload`` is canonical JSON of the parsed payload (keys sorted), so key order and
    spacing never make two copies differ; nor does the spelling of numbers. Only ids that arrived
    more than once have their contents compared. Columns ``event_id, copies, versions,
    winner_path, winner_line_no``.
    """
    content = F.struct(*[
        same_numbers(F.col(c)).alias(c) if c == "raw_payload" else F.col(c) for c in EVENT_COLUMNS if c != "event_id"
    ])
    order_cols = [c for c in ARRIVAL_ORDER if c in normalized.columns]
    repeated = normalized.groupBy("event_id").count().where("count > 1").select("event_id")
    stats = normalized.join(repeated, "event_id", "left_semi").groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(content).alias("versions"),
        F.min_by(F.struct("path", "line_no"), F.struct(*order_cols)).alias("_winner"),
    )
    return stats.where(F.col("versions") >= 2).select(
        "event_id",
        "copies",
        "versions",
        F.col("_winner.path").alias("winner_path"),
        F.col("_winner.line_no").alias("winner_line_no"),
    )


def late_events(deduped: DataFrame) -> DataFrame:
    """Deduplicated events that arrived in the file of a later hour than their creation hour.

    Nothing is dropped for lateness; this is a report. ``hours_late`` is whole hours from the
    hour of ``created_at`` to the winning file's hour.
    """
    created_hour = F.date_trunc("hour", F.col("created_at"))
    hours = (F.unix_micros(F.col("file_hour")) - F.unix_micros(created_hour)) / F.lit(3_600_000_000)
    return deduped.where(created_hour < F.col("file_hour")).select(
        "event_id",
        "event_type",
        "created_at",
        "file_hour",
        F.floor(hours).cast("int").alias("hours_late"),
    )
