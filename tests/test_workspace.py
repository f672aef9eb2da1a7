"""Written tables land under the session's checkpoint folder and read back unchanged."""

from __future__ import annotations

import os

from jobcast.workspace import Workspace, shared_root


def test_shared_root_is_the_configured_checkpoint_folder(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert shared_root(spark) == configured.rstrip("/")


def test_write_round_trip_keeps_columns_and_order(spark, tmp_path):
    ws = Workspace(spark, str(tmp_path / "ws"))
    df = spark.createDataFrame([(1, "a", 2024), (2, None, 2024), (3, "c", 2023)], "id int, name string, year int")
    back = ws.write(df.select("year", "id", "name"), "t", partition_by=("year",))
    assert back.columns == ["year", "id", "name"]
    assert sorted(back.collect()) == sorted(df.select("year", "id", "name").collect())
    assert {"year=2023", "year=2024"} <= set(os.listdir(tmp_path / "ws" / "t"))


def test_each_workspace_is_a_new_folder(spark):
    assert Workspace(spark).path != Workspace(spark).path


def test_feature_jobs_share_one_job_table(spark, small_root):
    from jobcast.plans import features

    ws = Workspace(spark)
    written = []
    write = ws.write
    ws.write = lambda df, name, *rest: written.append(name) or write(df, name, *rest)
    for job in (features.project_features, features.user_features, features.tool_features):
        assert job(spark, small_root, ws).count() > 0
    assert sorted(written) == ["job_table", "project_features", "tool_features", "user_features"]


def test_only_an_own_folder_is_discarded(spark, tmp_path):
    own, given = Workspace(spark), Workspace(spark, str(tmp_path / "kept"))
    for ws in (own, given):
        ws.write(spark.range(3), "t")
        ws.discard()
    assert not os.path.exists(own.path.removeprefix("file:"))
    assert given.path == str(tmp_path / "kept") and os.path.exists(tmp_path / "kept" / "t")


def test_empty_partitioned_table_reads_back(spark):
    back = Workspace(spark).write(spark.createDataFrame([], "id int, split string"), "t", partition_by=("split",))
    assert back.columns == ["id", "split"] and back.count() == 0
