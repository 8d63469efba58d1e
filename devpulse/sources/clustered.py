"""Stored tables rewritten for lookups: one folder a day, each sorted by repo and person.

A lookup of a day reads that day's folder alone. Within it, files and row groups hold narrow ranges
of repos, and filters on the person's column tell most row groups without that person apart.

Every rewrite goes to a new version folder. A small file, written last, makes it the current one,
so readers keep the version before until all tables are whole, and a rewrite that stops part-way
changes nothing. No version is ever changed or removed here.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from devpulse.session import configure_session

DAY = "day"
# Rows of one file, about 100 to 400 MB of events with their payloads.
ROWS_PER_FILE = 1_000_000
_ROW_GROUP_BYTES = 32 << 20


@dataclass(frozen=True)
class Clustering:
    """The columns that hold a row's time, repo and person."""

    time: str
    repo: str = "repo_id"
    person: str = "actor_login"


CLUSTERINGS = {
    "gh_events": Clustering("created_at"),
    "push_commits": Clustering("pushed_at", person="pusher_login"),
    "actor_repo_contributions": Clustering("first_contributed"),
    "funnel_events": Clustering("occurred_at"),
}


class ClusteredTables:
    """Versions of clustered tables below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = configure_session(spark), root.rstrip("/")
        self._known: dict[str, dict] = {}

    def _path(self, path: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _versions(self, inside: str = "") -> list[str]:
        fs, pattern = self._path(f"{self.root}/version=*{inside}")
        names = [s.getPath().toString().removesuffix(inside).rsplit("/", 1)[-1] for s in fs.globStatus(pattern) or []]
        return sorted(names)

    def current(self) -> str | None:
        """The newest whole version, or None if there is none yet."""
        return max(self._versions("/contents.json"), default=None)

    def contents(self, version: str) -> dict:
        """Schemas of a version's tables, and the names of the batches that it covers."""
        if version not in self._known:
            text = self.spark.read.text(f"{self.root}/{version}/contents.json", wholetext=True).first()
            self._known[version] = json.loads(text["value"])
        return self._known[version]

    def rewrite(self, tables: Mapping[str, DataFrame], covers: Iterable[str] = (), rows_per_file: int = ROWS_PER_FILE) -> str:
        """Write all rows of the tables as a new version, make it current and return its name.

        Rows keep all columns and values, and repeated rows stay. Two rewrites at once don't mix:
        the later one to start writing fails.
        """
        taken = self._versions()
        version = f"version={int(taken[-1].split('=')[1]) + 1 if taken else 1:08d}"
        for name, rows in tables.items():
            by = CLUSTERINGS[name]
            files = max(1, -(-rows.count() // rows_per_file))
            order = [DAY, by.repo, by.person, by.time]  # the last ones part a repo with very many rows
            dealt = rows.withColumn(DAY, F.to_date(by.time)).repartitionByRange(files, *order).sortWithinPartitions(*order)
            dealt.write.partitionBy(DAY).options(**{
                f"parquet.bloom.filter.enabled#{by.person}": "true",
                "parquet.bloom.filter.adaptive.enabled": "true",
                "parquet.block.size": str(_ROW_GROUP_BYTES),
            }).parquet(f"{self.root}/{version}/{name}")
        self._finish(version, {"schemas": {n: t.schema.jsonValue() for n, t in tables.items()}, "covers": sorted(covers)})
        return version

    def _finish(self, version: str, contents: dict) -> None:
        """Put the contents file in place at once; until then nobody reads the version."""
        fs, draft = self._path(f"{self.root}/{version}/_contents.json")
        out = fs.create(draft, False)
        out.write(bytearray(json.dumps(contents).encode()))
        out.close()
        if not fs.rename(draft, self._path(f"{self.root}/{version}/contents.json")[1]):
            raise FileExistsError(f"{version} is finished already")

    def table(self, name: str, version: str | None = None, columns: T.StructType | None = None) -> DataFrame:
        """A table of a version (the current one by default), with ``day`` as its last column.

        With ``columns``, those are read; columns that the version lacks are NULL.
        """
        version = version or self.current()
        if version is None:
            raise FileNotFoundError(f"no whole version below {self.root}")
        schema = columns or T.StructType.fromJson(self.contents(version)["schemas"][name])
        with_day = T.StructType([*schema.fields, T.StructField(DAY, T.DateType())])
        return self.spark.read.schema(with_day).parquet(f"{self.root}/{version}/{name}")

    def by_day(self) -> DataFrame:
        """Rows, repos, people, and first and last time of each table and day of the current version."""
        version, parts = self.current(), []
        for name in self.contents(version)["schemas"]:
            by = CLUSTERINGS[name]
            parts.append(self.table(name, version).groupBy(F.lit(name).alias("table_name"), DAY).agg(
                F.count("*").alias("row_count"),
                F.count_distinct(by.repo).alias("repos"),
                F.count_distinct(by.person).alias("people"),
                F.min(by.time).alias("first_at"),
                F.max(by.time).alias("last_at"),
            ))
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        return rows
