"""Derive the stored tables again from the payloads of stored events.

When rules or bot patterns change, history follows without fetching any file again: the payloads are
parsed once, the four tables are written anew beside the old ones, and both are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.functions.json import OBJECT, kind
from devpulse.operators import dedup, normalize
from devpulse.operators.normalize import TYPED_COLUMNS, EventRule
from devpulse.schemas import COMMIT_KEY, CONTRIBUTION_KEY, FUNNEL_KEY
from devpulse.session import configure_session
from devpulse.sources import lake as lk

_DERIVED = ("is_bot", *TYPED_COLUMNS)
_KEYS = {lk.COMMITS: COMMIT_KEY, lk.CONTRIBUTIONS: CONTRIBUTION_KEY, lk.FUNNEL: FUNNEL_KEY}


def as_valid_events(stored: DataFrame) -> DataFrame:
    """Stored events in the shape that normalisation takes; a payload that isn't an object becomes ``{}``.

    Events arrive in the order of their times, then their ids, as the files' own order isn't stored.
    """
    parsed = F.try_parse_json("raw_payload")
    base = ("event_id", "event_type", "created_at", "actor_login", "actor_id", "repo_id", "repo_name")
    return stored.select(
        F.col("event_id").alias("path"), F.col("created_at").alias("modification_time"),
        F.date_trunc("hour", "created_at").alias("file_hour"), F.lit(0).cast("long").alias("line_no"), *base,
        F.coalesce(F.when(kind(parsed) == OBJECT, parsed), F.parse_json(F.lit("{}"))).alias("payload"),
        F.col("raw_payload").alias("payload_json"),
        F.struct(*_DERIVED).alias("stored"),
    )


def _same(events: DataFrame) -> DataFrame:
    """Counts of events whose derived columns are as stored, and of others."""
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col("stored")[c]) for c in _DERIVED))
    return events.agg(F.count_if(~same).alias("changed"), F.count_if(same).alias("same"))


def _overlap(stored: DataFrame, derived: DataFrame, key: Sequence[str]) -> DataFrame:
    """Counts of distinct keys in both tables and in one of them; keys with a NULL are left out."""
    marked = stored.select(*key, F.lit(True).alias("old"), F.lit(False).alias("new")).unionByName(
        derived.select(*key, F.lit(False).alias("old"), F.lit(True).alias("new")))
    met = marked.dropna().groupBy(*key).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    return met.agg(
        F.count_if(F.col("old") & F.col("new")).alias("both"),
        F.count_if(~F.col("old")).alias("derived_only"),
        F.count_if(~F.col("new")).alias("stored_only"),
    )


def rederive_history(
    tables: Mapping[str, DataFrame], out: str, bot_patterns: Sequence[str], rules: Iterable[EventRule] | None = None
) -> DataFrame:
    """Write the four tables derived from stored events to ``<out>/<table>.parquet``; compare them with the stored ones.

    ``tables`` holds the stored tables by name. One row per table and outcome with the number of
    ``keys``: events that are the ``same`` or ``changed``; for the others, keys in ``both`` or one
    of the two tables.
    """
    spark = configure_session(tables[lk.EVENTS].sparkSession)

    def written(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    valid = written("parsed_events", as_valid_events(tables[lk.EVENTS]))
    columns = {name: lk.TABLE_SCHEMAS[name].fieldNames() for name in (lk.EVENTS, *_KEYS)}
    columns[lk.COMMITS].remove("commit_pos")
    events = normalize.normalize_events(valid, bot_patterns, rules, keep=("stored",))
    added = [c for c in dedup.added_columns(events) if c != "stored"]
    compared = written("compared_events", events.select(*columns[lk.EVENTS], *added, "stored"))
    derived = {
        lk.EVENTS: compared.drop("stored"),
        lk.COMMITS: dedup.dedup_commits(normalize.extract_push_commits(valid, rules)),
        lk.CONTRIBUTIONS: dedup.dedup_contributions(normalize.contribution_edges(valid, rules)),
        lk.FUNNEL: dedup.dedup_funnel(normalize.extract_funnel_events(valid, rules)),
    }
    for name in derived:
        rows = derived[name] if name == lk.EVENTS else derived[name].select(*columns[name])
        derived[name] = written(f"{name}.parquet", rows)
    counts = {lk.EVENTS: _same(compared)} | {name: _overlap(tables[name], derived[name], key) for name, key in _KEYS.items()}
    long = [
        row.select(F.lit(name).alias("table_name"), F.explode(F.create_map(*[x for c in row.columns for x in (F.lit(c), F.col(c))])).alias("outcome", "keys"))
        for name, row in counts.items()
    ]
    return reduce(DataFrame.unionByName, long)
