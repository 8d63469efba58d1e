"""Normalisation of valid raw events into the lake's tables.

Every derived table is a projection of the same valid-events DataFrame (columns ``path,
modification_time, file_hour, line_no, event_id, event_type, created_at, actor_login,
actor_id, repo_id, repo_name, payload``), so one parse feeds all of them with no union of
per-type scans.

What a type derives is described by an :class:`EventRule`: typed columns, a fallback test for a
misshapen payload, contribution edges and whether commit rows are exploded. The built-in rules
cover pull requests, pushes and forks; callers may add or override rules per type, and the last
rule given for a type wins. Rules are Column expressions folded into one ``select``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.functions.bots import bot_flag
from devpulse.functions.json import (
    OBJECT,
    as_string,
    integer,
    kind,
    misshapen,
    truthy,
    vget,
)
from devpulse.schemas import FUNNEL_EVENT_TYPES, KNOWN_EVENT_TYPES


def payload_col() -> Column:
    """The parsed payload column of checked lines."""
    return F.col("payload")


# Typed event columns and their Spark types; NULL unless a rule for the event's type sets them.
TYPED_COLUMNS = {
    "pr_number": "int",
    "pr_author_login": "string",
    "pr_action": "string",
    "pr_merged": "boolean",
    "pr_language": "string",
    "pr_base_repo_id": "bigint",
    "fork_forkee_repo_id": "bigint",
}


@dataclass(frozen=True)
class Edge:
    """A contribution edge a rule emits: the contributing login and the contribution type."""

    login: Column
    contribution_type: str


@dataclass(frozen=True)
class EventRule:
    """What normalisation derives from events of one type.

    ``prepare`` adds helper columns first (for example JSON kinds read by several expressions, so
    they are computed once per row). ``columns`` maps typed event columns to expressions over the
    valid-event columns (the payload is the variant column ``payload``). ``fallback`` flags a misshapen payload: such an event
    keeps its base row but loses typed columns, commits and edges. ``edges`` are emitted for
    every non-fallen event whose login is not NULL. ``commits`` explodes ``payload.commits``.
    """

    event_type: str
    columns: Mapping[str, Column] = field(default_factory=dict)
    prepare: Mapping[str, Column] = field(default_factory=dict)
    fallback: Column | None = None
    edges: Sequence[Edge] = ()
    commits: bool = False


def _pull_request_rule() -> EventRule:
    prepare = {
        "_pr_k_pr": kind(vget(payload_col(), "$.pull_request")),
        "_pr_k_base": kind(vget(payload_col(), "$.pull_request.base")),
        "_pr_k_repo": kind(vget(payload_col(), "$.pull_request.base.repo")),
    }
    fallback = (
        misshapen(vget(payload_col(), "$.pull_request"), F.col("_pr_k_pr"))
        | misshapen(vget(payload_col(), "$.pull_request.base"), F.col("_pr_k_base"))
        | misshapen(vget(payload_col(), "$.pull_request.base.repo"), F.col("_pr_k_repo"))
    )
    action = as_string(vget(payload_col(), "$.action"))
    author = as_string(vget(payload_col(), "$.pull_request.user.login"))
    author = F.when(author != "", author)
    language = as_string(vget(payload_col(), "$.pull_request.base.repo.language"))
    base_id = integer(vget(payload_col(), "$.pull_request.base.repo.id"))
    columns = {
        "pr_number": integer(vget(payload_col(), "$.pull_request.number")).try_cast("int"),
        "pr_author_login": author,
        "pr_action": action,
        "pr_merged": F.when(action == "closed", truthy(vget(payload_col(), "$.pull_request.merged"))),
        "pr_language": F.when(language != "", language),
        "pr_base_repo_id": F.when(base_id != 0, base_id),
    }
    return EventRule(
        "PullRequestEvent",
        columns=columns,
        prepare=prepare,
        fallback=fallback,
        edges=(Edge(author, "pr_author"),),
    )


def _push_rule() -> EventRule:
    commits = vget(payload_col(), "$.commits")
    entries = vget(payload_col(), "$.commits", "array<variant>")
    commits_kind = F.col("_push_k_commits")
    scalar_commits = commits_kind.isin("BOOLEAN") & F.coalesce(truthy(commits, commits_kind), F.lit(False))
    numeric_commits = (
        commits_kind.isNotNull()
        & ~commits_kind.isin("OBJECT", "ARRAY", "STRING", "BOOLEAN", "VOID")
        & (vget(commits, "$", "double") != 0)
    )
    bad_author = F.exists(
        entries,
        lambda c: (kind(c) == OBJECT) & misshapen(vget(c, "$.author")),
    )
    login = F.when(F.col("actor_login") != "", F.col("actor_login"))
    return EventRule(
        "PushEvent",
        prepare={"_push_k_commits": kind(commits)},
        fallback=scalar_commits | numeric_commits | F.coalesce(bad_author, F.lit(False)),
        edges=(Edge(login, "commit_author"),),
        commits=True,
    )


def _fork_rule() -> EventRule:
    return EventRule(
        "ForkEvent",
        columns={"fork_forkee_repo_id": integer(vget(payload_col(), "$.forkee.id"))},
    )


def default_rules() -> list[EventRule]:
    """Built-in rules: pull requests, pushes and forks. Other known types derive nothing."""
    return [_pull_request_rule(), _push_rule(), _fork_rule()]


def resolve_rules(rules: Iterable[EventRule] | None = None) -> dict[str, EventRule]:
    """Built-in rules overridden by ``rules``; the last rule for a type wins."""
    resolved = {r.event_type: r for r in default_rules()}
    for rule in rules or ():
        resolved[rule.event_type] = rule
    return resolved


def fell_back(rules: Mapping[str, EventRule]) -> Column:
    """True for events whose rule flags the payload as misshapen."""
    expr = F.lit(False)
    for event_type, rule in rules.items():
        if rule.fallback is not None:
            expr = F.when(
                F.col("event_type") == event_type, F.coalesce(rule.fallback, F.lit(False))
            ).otherwise(expr)
    return expr


def with_fallback(valid: DataFrame, rules: Mapping[str, EventRule] | None = None) -> DataFrame:
    """Valid events plus a ``fell_back`` flag (rules' helper columns are computed first)."""
    rules = rules if rules is not None else resolve_rules()
    prepared = valid
    for rule in rules.values():
        if rule.prepare:
            prepared = prepared.withColumns(
                {
                    name: F.when(F.col("event_type") == rule.event_type, expr)
                    for name, expr in rule.prepare.items()
                }
            )
    return prepared.withColumn("fell_back", fell_back(rules))


def normalization_fallback(valid: DataFrame) -> DataFrame:
    """Every valid event with ``fell_back``: its payload is misshapen for its type."""
    return with_fallback(valid).select("path", "line_no", "event_id", "event_type", "fell_back")


def _typed_column(name: str, rules: Mapping[str, EventRule]) -> Column:
    """A built-in column, cast to its type, or one that user rules add, which keeps its own type."""
    typed = lambda column: column.cast(TYPED_COLUMNS[name]) if name in TYPED_COLUMNS else column
    expr = typed(F.lit(None))
    for event_type, rule in rules.items():
        if name in rule.columns:
            expr = F.when((F.col("event_type") == event_type) & ~F.col("fell_back"), typed(rule.columns[name])).otherwise(expr)
    return expr.alias(name)


def pull_request_fields(valid: DataFrame) -> DataFrame:
    """PR number, payload author, action, merged flag, base language and base repo id.

    One row per non-fallen ``PullRequestEvent``. The author comes from the payload; the event's
    actor may be someone else, such as whoever merged it. ``pr_merged`` is NULL unless the
    action is ``closed``; then a missing flag means false and any truthy value means true.
    """
    rules = resolve_rules()
    flagged = with_fallback(valid.where(F.col("event_type") == "PullRequestEvent"), rules)
    return flagged.where(~F.col("fell_back")).select(
        "path", "line_no", "event_id",
        *[_typed_column(c, rules) for c in TYPED_COLUMNS if c.startswith("pr_")],
    )


def fork_fields(valid: DataFrame) -> DataFrame:
    """The new fork's repo id (``payload.forkee.id``) for every ``ForkEvent``; forks never fall back."""
    rules = resolve_rules()
    forks = with_fallback(valid.where(F.col("event_type") == "ForkEvent"), rules)
    return forks.select("path", "line_no", "event_id", _typed_column("fork_forkee_repo_id", rules))


def normalize_events(
    valid: DataFrame, bot_patterns: Sequence[str], rules: Iterable[EventRule] | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """One wide, sparse row per valid event, duplicates included.

    Columns ``path, line_no`` (plus arrival columns ``modification_time, file_hour``) and the
    stored event columns. Typed columns come from the event type's rule; events that fall back
    and unknown types keep only base columns and the payload (``raw_payload`` as JSON text).
    Columns named in ``keep`` are passed through.
    """
    resolved = resolve_rules(rules)
    flagged = with_fallback(valid, resolved)
    extra = sorted(
        {c for r in resolved.values() for c in r.columns if c not in TYPED_COLUMNS}
    )
    return flagged.select(
        "path",
        "modification_time",
        "file_hour",
        "line_no",
        "event_id",
        "event_type",
        "created_at",
        "actor_login",
        "actor_id",
        bot_flag(F.col("actor_login"), bot_patterns).alias("is_bot"),
        "repo_id",
        "repo_name",
        *[_typed_column(c, resolved) for c in TYPED_COLUMNS],
        *[_typed_column(c, resolved) for c in extra],
        F.col("payload_json").alias("raw_payload"),
        *keep,
    )


def extract_push_commits(valid: DataFrame, rules: Iterable[EventRule] | None = None) -> DataFrame:
    """One row per commit object of every non-fallen push, every parsed copy included.

    ``commit_pos`` is the 0-based array position; entries that are not objects are skipped but
    still count. Author name and email and the sha are kept only when they are strings.
    ``forced`` is the truthiness of ``payload.forced``.
    """
    resolved = resolve_rules(rules)
    types = [t for t, r in resolved.items() if r.commits]
    pushes = with_fallback(valid.where(F.col("event_type").isin(types)), resolved).where(
        ~F.col("fell_back")
    )
    exploded = pushes.select(
        "path", "modification_time", "file_hour", "line_no", "event_id", "repo_id", "repo_name",
        F.col("actor_login").alias("pusher_login"),
        truthy(vget(payload_col(), "$.forced")).alias("forced"),
        F.col("created_at").alias("pushed_at"),
        F.posexplode(vget(payload_col(), "$.commits", "array<variant>")).alias("commit_pos", "entry"),
    )
    entry = F.col("entry")
    return exploded.where(kind(entry) == OBJECT).select(
        "path", "modification_time", "file_hour", "line_no",
        F.col("commit_pos").cast("int").alias("commit_pos"),
        "event_id", "repo_id", "repo_name", "pusher_login",
        as_string(vget(entry, "$.author.name")).alias("author_name"),
        as_string(vget(entry, "$.author.email")).alias("author_email"),
        as_string(vget(entry, "$.sha")).alias("sha"),
        "forced", "pushed_at",
    )


def contribution_edges(
    valid: DataFrame, rules: Iterable[EventRule] | None = None, types: Sequence[str] | None = None
) -> DataFrame:
    """Contribution edges of every non-fallen event whose rule emits them (not deduplicated).

    Columns ``path, modification_time, file_hour, line_no, actor_login, repo_id, repo_name,
    contribution_type, first_contributed``; the repo is the event's envelope repo.
    """
    resolved = resolve_rules(rules)
    edge_rules = [(t, e) for t, r in resolved.items() for e in r.edges
                  if types is None or e.contribution_type in types]
    if not edge_rules:
        return valid.limit(0).select(
            "path", "modification_time", "file_hour", "line_no", "actor_login", "repo_id",
            "repo_name", F.lit("").alias("contribution_type"),
            F.col("created_at").alias("first_contributed"),
        )
    flagged = with_fallback(
        valid.where(F.col("event_type").isin(sorted({t for t, _ in edge_rules}))), resolved
    ).where(~F.col("fell_back"))
    candidates = F.array(
        *[
            F.when(
                F.col("event_type") == t,
                F.struct(e.login.cast("string").alias("login"), F.lit(e.contribution_type).alias("ctype")),
            )
            for t, e in edge_rules
        ]
    )
    exploded = flagged.select(
        "path", "modification_time", "file_hour", "line_no", "repo_id", "repo_name", "created_at",
        F.explode(F.filter(candidates, lambda x: x.isNotNull() & x["login"].isNotNull())).alias("edge"),
    )
    return exploded.select(
        "path", "modification_time", "file_hour", "line_no",
        F.col("edge.login").alias("actor_login"), "repo_id", "repo_name",
        F.col("edge.ctype").alias("contribution_type"),
        F.col("created_at").alias("first_contributed"),
    )


def pr_contributions(valid: DataFrame) -> DataFrame:
    """A ``pr_author`` edge for every pull request event of any action that names an author."""
    return contribution_edges(valid, types=("pr_author",))


def push_contributions(valid: DataFrame) -> DataFrame:
    """A ``commit_author`` edge for the pusher of every push, forced or empty pushes included."""
    return contribution_edges(valid, types=("commit_author",))


def extract_funnel_events(valid: DataFrame, rules: Iterable[EventRule] | None = None) -> DataFrame:
    """Star, fork and pull request events under their actor, every copy included.

    ``pr_action`` is the pull request action for non-fallen PR events, else NULL.
    """
    rules = resolve_rules(rules)
    funnel = with_fallback(valid.where(F.col("event_type").isin(*FUNNEL_EVENT_TYPES)), rules)
    return funnel.select(
        "path", "modification_time", "file_hour", "line_no", "actor_login", "repo_id",
        "repo_name", "event_type", F.col("created_at").alias("occurred_at"),
        _typed_column("pr_action", rules),
    )


def unknown_events(valid: DataFrame) -> DataFrame:
    """Events of unrecognised types, kept under their own type name with the payload as JSON."""
    return valid.where(~F.col("event_type").isin(*KNOWN_EVENT_TYPES)).select(
        "path", "line_no", "event_id", "event_type", "created_at", "actor_login", "repo_id",
        "repo_name", "payload_json",
    )
