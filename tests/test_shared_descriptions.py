"""A description of many users: its merged rows are counted, and only written where they are the result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from jobcast.operators import keywords
from jobcast.plans import dataset
from jobcast.plans.workload import RuntimeWorkload
from jobcast.sources.tables import SCHEMAS
from jobcast.workspace import Workspace
from tests.helpers import run, table
from tests.oracle import assert_same, duck

USERS = 12

CASES = {
    "tag_tools": (dataset.tag_tools, dataset.TAG_TOOLS_SQL),
    "tagging_agreement": (dataset.tagging_agreement, dataset.TAGGING_AGREEMENT_SQL),
}


@pytest.fixture(scope="module")
def shared_root(spark, tmp_path_factory):
    """Made-up tables in which all users run a job of the same description, on two days."""
    root = tmp_path_factory.mktemp("shared")
    runs = [run(f"r{i}", "100001", 1 + 2 * (i % 2), user_name=f"u{i}", job_description="all~users", job_run_time=100 + i,
                job_cmd=f"run_sim -n {i}") for i in range(USERS)]
    tools = [{"user_name": f"u{i}", "job_description": "all~users", "package": f"acme-sim{i % 3}-1", "year": 2024, "month": 1}
             for i in range(USERS)]
    for name in SCHEMAS:
        rows = {"job_runs": runs, "tool_log": tools}.get(name, [])
        table(spark, name, rows).coalesce(1).write.parquet(str(root / "parts" / name))
        part = next((root / "parts" / name).glob("*.parquet"))
        (root / f"{name}.parquet").symlink_to(part)
    return str(root)


@pytest.mark.parametrize("name", sorted(CASES))
def test_result_counts_every_merged_row(spark, shared_root, name):
    job, sql = CASES[name]
    assert assert_same(job(spark, shared_root), duck(shared_root), sql) > 0


def test_train_and_test_sets_are_tables_of_their_own(spark, shared_root, tmp_path):
    dataset.build_training_sets(spark, shared_root, workspace=Workspace(spark, str(tmp_path)))
    for split in dataset.SPLITS:
        rows = spark.read.parquet(str(tmp_path / f"{split}_set"))
        assert [(r.split, r["count"]) for r in rows.groupBy("split").count().collect()] == [(split, USERS // 2 * USERS**2)]


def test_keywords_are_learned_from_counted_rows(spark, shared_root):
    labelled = RuntimeWorkload(spark, shared_root, persist=True).labelled
    assert labelled.count() == USERS // 2 * 3  # train jobs and different tool sets
    assert labelled.groupBy().sum("copies").first()[0] == USERS // 2 * USERS**2


def test_learned_keywords_are_read_from_a_table(spark, shared_root):
    w = RuntimeWorkload(spark, shared_root)
    train = w.job_table.join(w.tool_sets.select("job_description", "user_name", "tool"), ["job_description", "user_name"])
    plan = keywords.learn_keywords(train, w.cfg)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Aggregate" not in plan


def test_only_keywords_are_sent_through_the_driver(spark):
    words = spark.createDataFrame([("sim", "run"), ("sim", "sim")], "tool string, word string")
    labelled = spark.createDataFrame([("run sim", "sim"), ("run_sim -x", "sim"), ("run", "syn")], "job_cmd string, tool_list string")
    precision = keywords.keyword_precision(labelled, words)
    tagged = keywords.tag_commands(labelled, words.select("tool", F.col("word").alias("keyword")))
    assert {(r.word, r.with_word, r.with_tool) for r in precision.collect()} == {("run", 3, 2), ("sim", 2, 2)}
    assert [r.tool_extracted for r in tagged.collect()] == ["sim"] * 3
    for result, lookups in ((precision, 2), (tagged, 1)):
        assert result._jdf.queryExecution().sparkPlan().toString().count("BroadcastHashJoin") == lookups
