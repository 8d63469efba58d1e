"""Reports over stored events: payload fields, payload schema drift and repo renames.

The payload is stored whole as JSON text, so fields that appeared through schema drift can be
read at any time without fetching archive files again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from devpulse.functions.json import json_path, kind, kind_name, vget

DEFAULT_PAYLOAD_PATHS = ("schema_rev", "pull_request.head.ref", "commits[0].sha")


def payload_fields(events: DataFrame, paths: Sequence[str] = DEFAULT_PAYLOAD_PATHS) -> DataFrame:
    """One row per stored event and chosen payload path whose value is present.

    Paths are dot-separated keys with optional ``[n]`` indexes; keys match exactly. A present
    JSON null gives kind ``null``; a missing key, an index past the end or a step into a
    non-container gives no row. Columns ``event_id, path, value_json, value_kind``.
    """
    payload = F.try_parse_json("raw_payload")
    found = F.array(
        *[
            F.struct(F.lit(p).alias("path"), vget(payload, json_path(p)).alias("value"))
            for p in paths
        ]
    )
    exploded = events.select("event_id", F.explode(found).alias("f")).where(
        F.col("f.value").isNotNull()
    )
    value = F.col("f.value")
    return exploded.select(
        "event_id",
        F.col("f.path").alias("path"),
        F.to_json(value).alias("value_json"),
        kind_name(kind(value)).alias("value_kind"),
    )


def payload_key_inventory(events: DataFrame) -> DataFrame:
    """Top-level payload keys per event type, with how many events carry each and when.

    Aggregated map-side per (type, key), so the shuffle carries one row per key and task.
    Columns ``event_type, payload_key, events, first_seen, last_seen``.
    """
    keys = F.array_distinct(F.json_object_keys("raw_payload"))
    exploded = events.select("event_type", "created_at", F.explode(keys).alias("payload_key"))
    return exploded.groupBy("event_type", "payload_key").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
    )


def repo_renames(events: DataFrame) -> DataFrame:
    """Repos stored under more than one name, with when each name was used.

    Events are first reduced to one row per (repo id, name) map-side, so the per-repo window
    only sees the handful of names of each repo. Columns ``repo_id, repo_name, events,
    first_seen, last_seen, names``.
    """
    pairs = events.groupBy("repo_id", "repo_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
    )
    names = F.count(F.lit(1)).over(Window.partitionBy("repo_id"))
    return pairs.withColumn("names", names).where(F.col("names") >= 2).select(
        "repo_id", "repo_name", "events", "first_seen", "last_seen",
        F.col("names").cast("bigint").alias("names"),
    )
