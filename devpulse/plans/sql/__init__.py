"""Plain SQL of the analyst questions and stored-table reports, one file per query.

Each file states, in plain SQL over views named after the stored tables (``gh_events``,
``push_commits``, ``actor_repo_contributions``, ``funnel_events``, ``pipeline_files``), what
the Spark query of the same name returns with its default parameters. The tests run them in
DuckDB and compare results.
"""

from __future__ import annotations

from importlib import resources


def query_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file of this package."""
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text()
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
