"""From archive lines to validated raw events.

``parse_lines`` turns each trimmed line into a JSON value (or a reject reason) and
``validate_envelope`` checks the fixed event envelope and flattens it. Rejected lines are kept as
rows, never dropped silently, so every salvaged line is either a valid event or a quarantined line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.functions.json import (
    NULL,
    OBJECT,
    STRING,
    as_string,
    event_time,
    kind_of_text,
    lax_integer,
    vget,
    with_kinds,
)

REJECT_INVALID_UTF8 = "invalid_utf8"
REJECT_INVALID_JSON = "invalid_json"
REJECT_VALIDATION = "validation"
STAGE_PARSE = "parse"
STAGE_VALIDATION = "validation"


def _parsed_value(text: Column) -> tuple[Column, Column]:
    """Parse ``text`` as exactly one JSON value followed only by white space.

    ``try_parse_json`` stops after the first value and ignores what follows, so the line is
    parsed inside ``[...]`` and inside ``{"k": ...}``: trailing text makes at least one of the
    two wrappers invalid (it would have to start with both ``]`` and ``}``).
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}")))
    single = (F.size(vget(in_array, "$", "array<variant>")) == 1) & in_object.isNotNull()
    return single, vget(in_array, "$[0]")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse every line as JSON; malformed lines are kept with a reason instead of failing.

    Adds ``reject_reason`` (NULL, ``invalid_utf8`` or ``invalid_json``), ``json_kind`` of the
    top-level value and ``value`` (the parsed variant, meaningful only for parsed lines). Bare NaN and Infinity are invalid;
    repeated object keys are allowed and the last one wins.
    """
    text = F.col("line").cast("string")
    utf8 = F.is_valid_utf8(text)
    single, value = _parsed_value(text)
    ok = utf8 & single
    reason = (
        F.when(~utf8, F.lit(REJECT_INVALID_UTF8))
        .when(~single | single.isNull(), F.lit(REJECT_INVALID_JSON))
        .otherwise(F.lit(None).cast("string"))
    )
    return lines.select(
        "*",
        reason.alias("reject_reason"),
        F.when(ok, kind_of_text(text)).alias("json_kind"),
        F.when(ok, value).alias("value"),
    )


def _optional_string(k: Column) -> Column:
    """True when a field (by its kind column) is absent, JSON null or a string."""
    return k.isNull() | k.isin(NULL, STRING)


# Envelope fields whose JSON kind validation needs, as variant paths of the parsed line.
_ENVELOPE_PATHS = {
    "_k_id": "$.id",
    "_k_type": "$.type",
    "_k_created": "$.created_at",
    "_k_repo": "$.repo",
    "_k_repo_id": "$.repo.id",
    "_k_repo_name": "$.repo.name",
    "_k_repo_url": "$.repo.url",
    "_k_actor": "$.actor",
    "_k_login": "$.actor.login",
    "_k_actor_id": "$.actor.id",
    "_k_display_login": "$.actor.display_login",
    "_k_gravatar_id": "$.actor.gravatar_id",
    "_k_url": "$.actor.url",
    "_k_avatar_url": "$.actor.avatar_url",
}


def validate_envelope(parsed: DataFrame) -> DataFrame:
    """Check the fixed envelope of each parsed line and flatten valid events.

    A parsed line is a valid event when it is an object whose ``id`` and ``type`` are strings,
    whose ``created_at`` is an ISO-8601 date or date-time or epoch seconds (milliseconds above
    2e10), whose ``repo`` is an object with a string ``name`` and an integer-like ``id``, whose
    optional ``actor`` is an object with an optional string ``login`` and optional integer-like
    ``id``, and whose optional ``payload`` is an object. Missing actor or login gives login
    ``''``; a missing payload gives ``{}``.

    Every input row is kept, parse rejects included, so one pass serves events, quarantine and
    counts. ``reject_stage`` is ``parse``, ``validation`` or NULL for a valid event and
    ``reject_reason`` the matching reason. The envelope columns ``event_id, event_type,
    created_at, actor_login, actor_id, repo_id, repo_name`` plus ``payload`` (variant) and
    ``payload_json`` (canonical JSON text) are meaningful only for valid events.
    """
    v = F.col("value")
    kinds = with_kinds(parsed, {name: vget(v, path) for name, path in _ENVELOPE_PATHS.items()})
    payload = vget(v, "$.payload")
    k = F.col
    staged = kinds.withColumns(
        {
            "_payload_json": F.to_json(payload),
            "_actor_id": lax_integer(vget(v, "$.actor.id"), k("_k_actor_id")),
            "_repo_id": lax_integer(vget(v, "$.repo.id"), k("_k_repo_id")),
            "_created": event_time(vget(v, "$.created_at"), k("_k_created")),
        }
    )
    payload_text = F.col("_payload_json")
    actor_ok = k("_k_actor").isNull() | (
        (k("_k_actor") == OBJECT)
        & (k("_k_login").isNull() | (k("_k_login") == STRING))
        & (k("_k_actor_id").isNull() | (k("_k_actor_id") == NULL) | k("_actor_id").isNotNull())
        & _optional_string(k("_k_display_login"))
        & _optional_string(k("_k_gravatar_id"))
        & _optional_string(k("_k_url"))
        & _optional_string(k("_k_avatar_url"))
    )
    valid = (
        (F.col("json_kind") == "object")
        & (k("_k_id") == STRING)
        & (k("_k_type") == STRING)
        & k("_created").isNotNull()
        & (k("_k_repo") == OBJECT)
        & k("_repo_id").isNotNull()
        & (k("_k_repo_name") == STRING)
        & _optional_string(k("_k_repo_url"))
        & actor_ok
        & (payload_text.isNull() | payload_text.startswith("{"))
    )
    parse_reason = F.col("reject_reason")
    stage = (
        F.when(parse_reason.isNotNull(), F.lit(STAGE_PARSE))
        .when(~F.coalesce(valid, F.lit(False)), F.lit(STAGE_VALIDATION))
    )
    checked = staged.withColumn("reject_stage", stage)
    ok = F.col("reject_stage").isNull()
    keep = [c for c in parsed.columns if c not in ("reject_reason", "value")]
    return checked.select(
        *keep,
        "reject_stage",
        F.coalesce(parse_reason, F.when(~ok, F.lit(REJECT_VALIDATION))).alias("reject_reason"),
        F.when(ok, vget(v, "$.id", "string")).alias("event_id"),
        F.when(ok, vget(v, "$.type", "string")).alias("event_type"),
        F.when(ok, F.col("_created")).alias("created_at"),
        F.when(ok, F.coalesce(as_string(vget(v, "$.actor.login"), k("_k_login")), F.lit("")))
        .alias("actor_login"),
        F.when(ok, F.col("_actor_id")).alias("actor_id"),
        F.when(ok, F.col("_repo_id")).alias("repo_id"),
        F.when(ok, vget(v, "$.repo.name", "string")).alias("repo_name"),
        F.when(ok, F.coalesce(payload, F.parse_json(F.lit("{}")))).alias("payload"),
        F.when(ok, F.coalesce(payload_text, F.lit("{}"))).alias("payload_json"),
    )


ENVELOPE_COLUMNS = (
    "event_id", "event_type", "created_at", "actor_login", "actor_id", "repo_id", "repo_name",
)


def envelope_report(validated: DataFrame) -> DataFrame:
    """Validation outcome of every line that parsed: ``path, line_no, reject_reason`` plus the
    envelope columns of valid events (NULL on rejected rows)."""
    return validated.where(F.coalesce(F.col("reject_stage"), F.lit("")) != STAGE_PARSE).select(
        "path", "line_no", "reject_reason", *ENVELOPE_COLUMNS
    )


def valid_events(validated: DataFrame) -> DataFrame:
    """Accepted rows of :func:`validate_envelope`, every copy kept, without parse columns."""
    return validated.where(F.col("reject_stage").isNull()).drop(
        "reject_stage", "reject_reason", "json_kind", "line"
    )


def rejected_lines(validated: DataFrame) -> DataFrame:
    """Quarantine rows: every line that failed parsing or envelope validation.

    Columns ``path, line_no, stage, reason, line`` (the trimmed original bytes).
    """
    return validated.where(F.col("reject_stage").isNotNull()).select(
        "path",
        "line_no",
        F.col("reject_stage").alias("stage"),
        F.col("reject_reason").alias("reason"),
        "line",
    )
