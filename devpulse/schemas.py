"""Table shapes, keys and the event types the normaliser knows."""

from __future__ import annotations

# The nine event types that normalisation recognises; any other type is kept as an unknown event.
KNOWN_EVENT_TYPES = (
    "WatchEvent",
    "ForkEvent",
    "PullRequestEvent",
    "PushEvent",
    "IssuesEvent",
    "IssueCommentEvent",
    "CreateEvent",
    "DeleteEvent",
    "ReleaseEvent",
)

# Event types that feed the star -> fork -> pull request funnel.
FUNNEL_EVENT_TYPES = ("WatchEvent", "ForkEvent", "PullRequestEvent")

EVENT_COLUMNS = (
    "event_id",
    "event_type",
    "created_at",
    "actor_login",
    "actor_id",
    "is_bot",
    "repo_id",
    "repo_name",
    "pr_number",
    "pr_author_login",
    "pr_action",
    "pr_merged",
    "pr_language",
    "pr_base_repo_id",
    "fork_forkee_repo_id",
    "raw_payload",
)

COMMIT_COLUMNS = (
    "event_id",
    "repo_id",
    "repo_name",
    "pusher_login",
    "author_name",
    "author_email",
    "sha",
    "forced",
    "pushed_at",
)

CONTRIBUTION_COLUMNS = ("actor_login", "repo_id", "contribution_type", "repo_name", "first_contributed")

FUNNEL_COLUMNS = ("actor_login", "repo_id", "event_type", "occurred_at", "repo_name", "pr_action")

LEDGER_COLUMNS = ("filename", "sim_hour", "ingested_at", "event_count", "status")

# Keys of the stored tables. The lake does not enforce them; dedup and merge operators do.
EVENT_KEY = ("event_id",)
COMMIT_KEY = ("event_id", "sha")
CONTRIBUTION_KEY = ("actor_login", "repo_id", "contribution_type")
FUNNEL_KEY = ("actor_login", "repo_id", "event_type", "occurred_at")

# Arrival order of a row: files by landing time, then hour, then path; lines by position.
ARRIVAL_ORDER = ("modification_time", "file_hour", "path", "line_no", "commit_pos")

# Names of the stored tables inside a lake folder.
STORED_TABLES = (
    "gh_events",
    "push_commits",
    "actor_repo_contributions",
    "funnel_events",
    "pipeline_files",
)
