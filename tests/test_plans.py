"""Physical-plan properties the jobs rely on to scale."""

from __future__ import annotations

import contextlib
import re
import io

import pytest

from jobcast.plans import dataset, features, log
from jobcast.plans.workload import RuntimeWorkload


def formatted(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


plan_text = formatted


@pytest.mark.parametrize(
    "job",
    [log.job_table, log.resolve_projects, features.project_features, features.user_features,
     features.tool_features, dataset.merge_features, dataset.training_rows],
)
def test_no_python_in_plans(spark, small_root, job):
    text = plan_text(job(spark, small_root))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in text


def test_window_reaches_the_scan(spark, small_root):
    text = formatted(log.eligible_runs(spark, small_root))
    scan = text[text.index("Scan parquet"):]
    pushed = scan[scan.index("PushedFilters"):].splitlines()[0]
    assert "EqualTo(year,2024)" in pushed and "GreaterThanOrEqual(day,1)" in pushed and "LessThanOrEqual(day,4)" in pushed


def test_scan_reads_only_needed_columns(spark, small_root):
    text = formatted(log.queue_runtime_summary(spark, small_root))
    schema = text[text.index("ReadSchema"):].splitlines()[0]
    assert "job_cmd" not in schema and "project_name" not in schema


def test_job_table_aggregates_partially_before_the_job_key_shuffle(spark, small_root):
    text = formatted(RuntimeWorkload(spark, small_root).job_table)
    # one partial and one final aggregate per shuffle: run de-duplication and the job key
    assert "hashpartitioning(row_sha2" in text and "hashpartitioning(job_description" in text
    assert "partial_min(struct" in text and "partial_avg" in text


def test_fixed_lookup_tables_are_broadcast(spark, small_root):
    text = formatted(features.milestone_calendar(spark, small_root))
    assert "BroadcastHashJoin" in text and "BroadcastNestedLoopJoin" not in text


WINDOW_JOBS = [
    features.rolling_runtime_mean,
    features.asof_milestone,
    features.directory_changes,
    features.milestone_phase_runtime,
    log.runtime_drift,
    dataset.top_words_per_tool,
]


def test_partitioned_log_is_pruned(spark, small_root, tmp_path):
    from jobcast.config import Workload
    from jobcast.operators.runs import eligible_runs
    from jobcast.sources.tables import Tables, read_table

    root = str(tmp_path)
    read_table(spark, small_root, "job_runs").write.partitionBy("year", "month", "day").parquet(f"{root}/job_runs.parquet")
    cfg = Workload()
    flat = eligible_runs(Tables(spark, small_root).job_log_window(cfg), cfg)
    laid_out = eligible_runs(Tables(spark, root).job_log_window(cfg), cfg)
    assert sorted(laid_out.select("row_sha2").collect()) == sorted(flat.select("row_sha2").collect())
    text = formatted(laid_out)
    filters = text[text.index("PartitionFilters"):].splitlines()[0]
    assert "day" in filters and "year" in filters


def test_command_line_runner_writes_a_job(spark, small_root, tmp_path):
    from jobcast.__main__ import MODULES, find_job, is_job, main

    names = {n for m in MODULES for n, f in vars(m).items() if is_job(f)}
    assert "job_table" in names and "build_training_sets" not in names
    assert find_job("alias_catalog") is log.alias_catalog
    out = str(tmp_path / "catalog")
    main(["alias_catalog", small_root, out])
    assert spark.read.parquet(out).count() == log.alias_catalog(spark, small_root).count()
