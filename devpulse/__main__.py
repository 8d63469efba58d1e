"""Command line: run an analyst question by name, or ingest landed archive files into a lake.

    python -m devpulse query top_languages --tables /data/tables --param min_merged=20
    python -m devpulse query collaboration_network --tables /data/tables --param seed=alice \\
        --out /data/reports/network
    python -m devpulse ingest --tables /data/tables --lake /data/lake
    python -m devpulse ingest --tables /data/tables --landing /data/landing --lake /data/lake

``--tables`` is a folder of ``<table>.parquet`` (the stored tables, ``landed_files`` and
``bot_patterns``); ``--landing`` reads archive files from a landing folder instead of
``landed_files``. Without ``--out`` a question prints its rows as JSON lines; with it they are
written as Parquet. Run it with ``spark-submit`` to use a cluster; the session must
name a shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from devpulse.plans import jobs
from devpulse.plans.ingest import ingest_files
from devpulse.session import configure_session
from devpulse.sources.lake import Lake
from devpulse.streaming.ingest import landing_files


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def _params(pairs: list[str]) -> dict:
    out = {}
    for pair in pairs:
        key, sep, value = pair.partition("=")
        if not sep:
            raise SystemExit(f"--param wants key=value, got {pair!r}")
        out[key] = _value(value) if key != "seed" else value
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="devpulse", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    q = sub.add_parser("query", help="run one analyst question")
    q.add_argument("name", choices=sorted(jobs.ANALYST_QUESTIONS))
    q.add_argument("--tables", required=True)
    q.add_argument("--param", action="append", default=[])
    q.add_argument("--out")
    i = sub.add_parser("ingest", help="ingest the window's landed files into a lake")
    i.add_argument("--tables", required=True)
    i.add_argument("--lake", required=True)
    i.add_argument("--landing")
    args = parser.parse_args(argv)

    spark = configure_session(SparkSession.builder.appName("devpulse").getOrCreate())
    if args.command == "query":
        df = jobs.run_analyst_query(spark, args.tables, args.name, **_params(args.param))
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            for row in df.toJSON().toLocalIterator():
                print(row)
    else:
        landed = landing_files(spark, args.landing) if args.landing else jobs.landed(spark, args.tables)
        key = ingest_files(Lake(spark, args.lake), landed, jobs.bot_patterns(spark, args.tables))
        print(f"batch {key}" if key else "nothing new to ingest")
    return 0


if __name__ == "__main__":
    sys.exit(main())
