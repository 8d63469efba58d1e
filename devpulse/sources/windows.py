"""The replay window of the archive: the UTC hours ``[start, end)`` that ingest covers.

The defaults are the six days the project was built around; every job takes its own bounds.
"""

WINDOW_START = "2024-01-15 00:00:00"
WINDOW_END = "2024-01-21 00:00:00"
