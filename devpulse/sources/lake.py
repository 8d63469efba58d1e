"""The lake: Parquet tables grown by append-only, idempotent ingest batches.

A lake is a folder with one sub-folder per table. Every ingest batch writes its rows of each
table to ``<root>/<table>/batch=<key>`` and writes its file-ledger rows last; the ledger is the
commit record. Readers only see batches the ledger lists, so a batch that stopped between table
writes stays invisible until it is run again, and running it again overwrites its own folders.

A lake may sit on top of a read-only *history*: a folder of stored tables written by earlier
ingests (``<history>/<table>.parquet``). Reads return history rows plus committed batch rows,
and insert-if-absent merges compare new keys against both, so history is never copied.

:meth:`Lake.compact` rewrites the big tables, history included, for lookups by day, repo and
person. Later reads take the rewritten rows and the batches committed since.

User rules may add columns to the events table. Each batch that brings new ones records them, and
events stored without them read as NULL there.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from devpulse.session import configure_session
from devpulse.sources.clustered import CLUSTERINGS, DAY, ROWS_PER_FILE, ClusteredTables

EVENTS = "gh_events"
COMMITS = "push_commits"
CONTRIBUTIONS = "actor_repo_contributions"
FUNNEL = "funnel_events"
LEDGER = "pipeline_files"
QUARANTINE = "rejected_lines"
METRICS = "ingest_metrics"
FILE_REPORT = "file_report"
ADDED_COLUMNS = "added_columns"

_EVENT_FIELDS = [
    ("event_id", T.StringType()),
    ("event_type", T.StringType()),
    ("created_at", T.TimestampType()),
    ("actor_login", T.StringType()),
    ("actor_id", T.LongType()),
    ("is_bot", T.BooleanType()),
    ("repo_id", T.LongType()),
    ("repo_name", T.StringType()),
    ("pr_number", T.IntegerType()),
    ("pr_author_login", T.StringType()),
    ("pr_action", T.StringType()),
    ("pr_merged", T.BooleanType()),
    ("pr_language", T.StringType()),
    ("pr_base_repo_id", T.LongType()),
    ("fork_forkee_repo_id", T.LongType()),
    ("raw_payload", T.StringType()),
]


def _schema(fields) -> T.StructType:
    return T.StructType([T.StructField(name, type_) for name, type_ in fields])


# Columns each lake table stores. ``commit_pos`` is kept so commits without a sha stay keyed by
# position across batches; stored history has no such column and reads it as NULL.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    EVENTS: _schema(_EVENT_FIELDS),
    COMMITS: _schema(
        [
            ("event_id", T.StringType()),
            ("repo_id", T.LongType()),
            ("repo_name", T.StringType()),
            ("pusher_login", T.StringType()),
            ("author_name", T.StringType()),
            ("author_email", T.StringType()),
            ("sha", T.StringType()),
            ("forced", T.BooleanType()),
            ("pushed_at", T.TimestampType()),
            ("commit_pos", T.IntegerType()),
        ]
    ),
    CONTRIBUTIONS: _schema(
        [
            ("actor_login", T.StringType()),
            ("repo_id", T.LongType()),
            ("contribution_type", T.StringType()),
            ("repo_name", T.StringType()),
            ("first_contributed", T.TimestampType()),
        ]
    ),
    FUNNEL: _schema(
        [
            ("actor_login", T.StringType()),
            ("repo_id", T.LongType()),
            ("event_type", T.StringType()),
            ("occurred_at", T.TimestampType()),
            ("repo_name", T.StringType()),
            ("pr_action", T.StringType()),
        ]
    ),
    LEDGER: _schema(
        [
            ("filename", T.StringType()),
            ("sim_hour", T.TimestampType()),
            ("ingested_at", T.TimestampType()),
            ("event_count", T.IntegerType()),
            ("status", T.StringType()),
        ]
    ),
    QUARANTINE: _schema(
        [
            ("path", T.StringType()),
            ("line_no", T.LongType()),
            ("stage", T.StringType()),
            ("reason", T.StringType()),
            ("line", T.BinaryType()),
        ]
    ),
    METRICS: _schema(
        [
            ("path", T.StringType()),
            ("modification_time", T.TimestampType()),
            ("partial_gzip_files", T.LongType()),
            ("json_parse_errors", T.LongType()),
            ("validation_errors", T.LongType()),
            ("valid_events", T.LongType()),
            ("unknown_event_types", T.LongType()),
            ("normalization_errors", T.LongType()),
            ("commit_rows", T.LongType()),
        ]
    ),
    FILE_REPORT: _schema(
        [
            ("path", T.StringType()),
            ("file_hour", T.TimestampType()),
            ("status", T.StringType()),
            ("valid_events", T.LongType()),
            ("new_events", T.LongType()),
        ]
    ),
    # Columns that user rules add to the events table, recorded by the batch that first had them.
    ADDED_COLUMNS: _schema([("name", T.StringType()), ("type", T.StringType())]),
}

# Tables that stored history can hold.
HISTORY_TABLES = (EVENTS, COMMITS, CONTRIBUTIONS, FUNNEL, LEDGER)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read stored table ``name`` of a history folder (``<root>/<name>.parquet``)."""
    configure_session(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (staging output only)."""
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


# Independent writes of one batch submitted at once; Spark runs their tasks side by side.
CONCURRENT_WRITES = 4


def run_concurrently(actions: list[Callable[[], None]], workers: int = CONCURRENT_WRITES) -> None:
    """Run independent Spark actions from a few driver threads; re-raise the first failure.

    Every action runs to its end before a failure is raised, so no write is left half-started.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(actions)))) as pool:
        futures = [pool.submit(action) for action in actions]
    for future in futures:
        future.result()


class Lake:
    """Tables of one lake folder, optionally on top of a read-only history folder."""

    def __init__(self, spark: SparkSession, root: str, history: str | None = None):
        self.spark = configure_session(spark)
        self.root = root.rstrip("/")
        self.history = history.rstrip("/") if history else None
        self.clustered = ClusteredTables(self.spark, f"{self.root}/clustered")

    # ------------------------------------------------------------------ paths

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def batch_path(self, name: str, batch: str) -> str:
        return f"{self.table_path(name)}/batch={batch}"

    def staging_path(self, name: str, batch: str) -> str:
        return f"{self.root}/_staging/{name}/batch={batch}"

    # ------------------------------------------------------------------ reads

    def _empty(self, name: str) -> DataFrame:
        return self.spark.createDataFrame([], self.schema(name))

    def schema(self, name: str, keys: list[str] | None = None) -> T.StructType:
        """Columns of a table: the fixed ones, and for events those that committed rules added."""
        fixed = TABLE_SCHEMAS[name]
        if name != EVENTS or not path_exists(self.spark, self.table_path(ADDED_COLUMNS)):
            return fixed
        added = self.batch_rows(ADDED_COLUMNS, keys).distinct().orderBy("name").collect()
        return T.StructType([*fixed.fields, *(T.StructField(r["name"], T.DataType.fromDDL(r["type"])) for r in added)])

    def committed_keys(self) -> list[str]:
        """Keys of committed batches: those whose ledger folder holds Spark's success marker.

        The ledger is written last, so a batch that stopped earlier has no key here. Only batch
        keys (one per ingest run or trigger) reach the driver, never rows.
        """
        fs, hpath = _fs_path(self.spark, f"{self.table_path(LEDGER)}/batch=*/_SUCCESS")
        statuses = fs.globStatus(hpath) or []
        keys = [str(st.getPath().getParent().getName()).split("=", 1)[1] for st in statuses]
        return sorted(keys)

    def batch_rows(self, name: str, keys: list[str] | None = None, all_keys: list[str] | None = None) -> DataFrame:
        """Rows of committed batches only (no history), with the columns that ``all_keys`` have.

        Only the committed batch folders are read, so a batch being rewritten is never also
        being read.
        """
        keys = self.committed_keys() if keys is None else keys
        paths = [self.batch_path(name, k) for k in keys]
        paths = [p for p in paths if path_exists(self.spark, p)]
        if not paths:
            return self.spark.createDataFrame([], self.schema(name, all_keys or keys))
        return self.spark.read.schema(self.schema(name, all_keys or keys)).parquet(*paths)

    def history_rows(self, name: str, keys: list[str] | None = None) -> DataFrame:
        """Rows of the history folder in the lake's column layout (missing columns NULL)."""
        if self.history is None or name not in HISTORY_TABLES:
            return self._empty(name)
        stored = read_table(self.spark, self.history, name)
        return stored.select(
            *[
                (F.col(f.name) if f.name in stored.columns else F.lit(None))
                .cast(f.dataType)
                .alias(f.name)
                for f in self.schema(name, keys).fields
            ]
        )

    def table(self, name: str, keys: list[str] | None = None) -> DataFrame:
        """History rows plus the rows of every committed batch."""
        rewritten, others = self._parts(name, keys)
        return others if rewritten is None else rewritten.drop(DAY).unionByName(others)

    def on_days(self, name: str, first: str, last: str) -> DataFrame:
        """Rows of a big table whose UTC date is in ``[first, last]``; rewritten days are read alone."""
        rewritten, others = self._parts(name, None)
        found = others.where(F.to_date(CLUSTERINGS[name].time).between(F.to_date(F.lit(first)), F.to_date(F.lit(last))))
        if rewritten is None:
            return found
        return rewritten.where(F.col(DAY).between(F.to_date(F.lit(first)), F.to_date(F.lit(last)))).drop(DAY).unionByName(found)

    def _parts(self, name: str, keys: list[str] | None) -> tuple[DataFrame | None, DataFrame]:
        """Rewritten rows with their day, if there are any, and the rows that they don't cover."""
        keys = self.committed_keys() if keys is None else keys
        version = self.clustered.current() if name in CLUSTERINGS else None
        if version is None:
            return None, self.history_rows(name, keys).unionByName(self.batch_rows(name, keys))
        covered = set(self.clustered.contents(version)["covers"])
        rewritten = self.clustered.table(name, version, self.schema(name, keys))
        return rewritten, self.batch_rows(name, [k for k in keys if k not in covered], keys)

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> str:
        """Rewrite the big tables by day, repo and person; return the new version's name.

        No row changes. Batches committed meanwhile are read beside the new version. Old files
        stay, for readers that began with them.
        """
        keys = self.committed_keys()
        return self.clustered.rewrite({name: self.table(name, keys) for name in CLUSTERINGS}, keys, rows_per_file)

    # ------------------------------------------------------------------ writes

    def write_batch_table(self, name: str, batch: str, rows: DataFrame) -> None:
        """Overwrite this batch's folder of one table; earlier batches are never touched.

        Events keep columns beyond the fixed ones.
        """
        schema = TABLE_SCHEMAS[name]
        added = [c for c in rows.columns if c not in schema.fieldNames()] if name == EVENTS else []
        rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields], *added).write.mode(
            "overwrite"
        ).parquet(self.batch_path(name, batch))

    def write_tables(
        self, batch: str, tables: Mapping[str, DataFrame], on_table_written=None
    ) -> None:
        """Write one batch: every table but the ledger, then the ledger (the commit).

        The other tables are independent Spark jobs and are submitted together; the ledger is
        written only after all of them succeeded.
        """

        def write(name: str) -> None:
            self.write_batch_table(name, batch, tables[name])
            if on_table_written is not None:
                on_table_written(name)

        run_concurrently([lambda n=name: write(n) for name in tables if name != LEDGER])
        write(LEDGER)
