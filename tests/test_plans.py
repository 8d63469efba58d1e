"""Plan checks: the analyst questions read only the columns they need, push filters into the
scan, stay on the JVM and never form a cartesian product; archive checks use Python only to
inflate files."""

from __future__ import annotations

import pytest

from devpulse.plans import jobs

ANALYST = ("top_languages", "authors_vs_pushers", "collaborator_pairs", "conversion_funnel",
           "collaboration_network", "collaborator_degree", "top_pr_repos", "network_distances")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ANALYST)
def test_analyst_plans(spark, mid_dir, name):
    plan = physical(getattr(jobs, name)(spark, mid_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan and "MapInArrow" not in plan and "MapInPandas" not in plan
    assert "raw_payload" not in plan


def test_language_query_pushes_its_filter(spark, mid_dir):
    plan = physical(jobs.top_languages(spark, mid_dir))
    # The plan text cuts long filter lists, so match the start of the pushed equality.
    assert "PushedFilters: [" in plan and "EqualTo(event_type,PullRequestEv" in plan


def test_archive_checks_use_python_only_to_inflate(spark, small_dir):
    fresh = jobs.ArchiveStages(jobs.landed(spark, small_dir), jobs.bot_patterns(spark, small_dir), None)
    staged = physical(fresh.staging_frame())
    assert "MapInArrow" in staged and "EvalPython" not in staged
    st = jobs.stages(spark, small_dir)
    for df in (st.normalized, st.commits, st.edges, st.funnel, st.ledger, st.metrics):
        plan = physical(df)
        assert "EvalPython" not in plan and "MapInArrow" not in plan


def test_every_line_is_an_event_or_a_reject(spark, small_dir, data_dir):
    import os

    for root in (small_dir, os.path.join(data_dir, "odd")):
        st = jobs.stages(spark, root)
        lines = jobs.archive_salvage(spark, root).count()
        assert lines == st.valid.count() + st.rejected.count()


def test_partitioning_changes_nothing(spark, small_dir):
    from devpulse.plans.stages import ArchiveStages

    landed = jobs.landed(spark, small_dir)
    patterns = jobs.bot_patterns(spark, small_dir)
    one = ArchiveStages(landed.coalesce(1), patterns).materialize().events_table()
    many = ArchiveStages(landed.repartition(7, "length"), patterns).materialize().events_table()
    assert sorted(map(tuple, one.collect()), key=repr) == sorted(map(tuple, many.collect()), key=repr)


def test_bounded_batch_never_shuffles_stored_events(spark, mid_dir):
    from devpulse.operators import merge

    stored = spark.read.parquet(f"{mid_dir}/gh_events.parquet")
    batch = stored.limit(100)
    plan = physical(merge.absent_events(stored, batch, new_rows=100))
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
    unbounded = physical(merge.absent_events(stored, batch))
    assert "LeftAnti" in unbounded
