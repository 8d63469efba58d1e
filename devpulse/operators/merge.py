"""Insert-if-absent merges of newly ingested rows into stored history.

A stored row always wins: new rows are anti-joined against the stored keys and appended, so
merging the same input again adds nothing. Keys are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.operators.dedup import added_columns
from devpulse.schemas import (
    COMMIT_COLUMNS,
    CONTRIBUTION_COLUMNS,
    CONTRIBUTION_KEY,
    EVENT_COLUMNS,
    FUNNEL_COLUMNS,
    FUNNEL_KEY,
)


# A batch with at most this many rows has its keys broadcast to the stored table, which is then
# only scanned (key columns) and never shuffled; larger batches use a sort-merge anti-join.
BROADCAST_BATCH_ROWS = 1_000_000


def without_stored(
    new: DataFrame, stored_keys: DataFrame, key: list[str], new_rows: int | None = None
) -> DataFrame:
    """Rows of ``new`` whose ``key`` is not among ``stored_keys`` (NULL keys never match).

    With ``new_rows`` known and at most :data:`BROADCAST_BATCH_ROWS`, the batch's keys are
    broadcast to find the few stored matches, and only those matches meet the batch; the stored
    table is read once and not shuffled, however large it has grown.
    """
    if new_rows is not None and new_rows <= BROADCAST_BATCH_ROWS:
        batch_keys = F.broadcast(new.select(*key).distinct())
        hits = stored_keys.join(batch_keys, key, "left_semi").distinct()
        return new.join(F.broadcast(hits), key, "left_anti")
    return new.join(stored_keys, key, "left_anti")


def absent_events(stored: DataFrame, new: DataFrame, new_rows: int | None = None) -> DataFrame:
    """New event rows whose ``event_id`` is not stored, with the columns that user rules added."""
    columns = [*EVENT_COLUMNS, *added_columns(new)]
    return without_stored(new.select(*columns), stored.select("event_id"), ["event_id"], new_rows)


def absent_commits(
    stored: DataFrame, new: DataFrame, keep_position: bool = False, new_rows: int | None = None
) -> DataFrame:
    """New commits not yet stored for the same push.

    A commit with a sha is new when ``(event_id, sha)`` is not stored. A commit without a sha
    is keyed by its position: it is new when no stored sha-less row has the same
    ``(event_id, commit_pos)``, and, against stored rows that carry no position (history
    written before positions were kept), only when its push has no stored rows at all.
    ``keep_position`` keeps ``commit_pos`` in the output.
    """
    columns = [*COMMIT_COLUMNS, "commit_pos"] if keep_position else list(COMMIT_COLUMNS)
    if "commit_pos" not in stored.columns:
        stored = stored.withColumn("commit_pos", F.lit(None).cast("int"))
    with_sha = without_stored(
        new.where(F.col("sha").isNotNull()),
        stored.where(F.col("sha").isNotNull()).select("event_id", "sha"),
        ["event_id", "sha"],
        new_rows,
    )
    positioned = stored.where(F.col("sha").isNull() & F.col("commit_pos").isNotNull()).select(
        "event_id", "commit_pos"
    )
    unpositioned = stored.where(F.col("commit_pos").isNull()).select("event_id")
    without_sha = without_stored(
        without_stored(new.where(F.col("sha").isNull()), positioned, ["event_id", "commit_pos"], new_rows),
        unpositioned,
        ["event_id"],
        new_rows,
    )
    return with_sha.select(*columns).unionByName(without_sha.select(*columns))


def absent_contributions(stored: DataFrame, new: DataFrame, new_rows: int | None = None) -> DataFrame:
    key = list(CONTRIBUTION_KEY)
    return without_stored(new.select(*CONTRIBUTION_COLUMNS), stored.select(*key), key, new_rows)


def absent_funnel(stored: DataFrame, new: DataFrame, new_rows: int | None = None) -> DataFrame:
    key = list(FUNNEL_KEY)
    return without_stored(new.select(*FUNNEL_COLUMNS), stored.select(*key), key, new_rows)
