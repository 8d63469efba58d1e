"""devpulse: developer-activity analytics over an hourly public code-hosting event archive.

The library turns hourly gzipped JSON-lines archive files into four deduplicated tables
(events, push commits, actor/repo contribution edges and funnel rows) and answers analyst
questions over those tables. Every step is a function from DataFrames to DataFrames, so the
same code runs as a batch job, inside a Structured Streaming ``foreachBatch`` and in tests.
"""

from devpulse.session import configure_session, work_dir

__all__ = ["configure_session", "work_dir"]
