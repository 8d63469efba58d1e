"""Written steps of a long job: each ends the lineage, so a lost executor repeats little."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Shuffle files go as soon as a step is written, and tasks exchange long texts in small batches.
_WHILE_WRITING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}


def stored(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Write rows as Parquet and read them back."""
    conf = rows.sparkSession.conf
    before = {name: conf.get(name) for name in _WHILE_WRITING}
    try:
        for name, value in _WHILE_WRITING.items():
            conf.set(name, value)
        rows.write.options(**options).parquet(path)
    finally:
        for name, value in before.items():
            conf.set(name, value)
    return rows.sparkSession.read.parquet(path)
