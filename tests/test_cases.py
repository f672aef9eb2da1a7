"""Hand-worked cases for boundaries and traps of the runtime workload."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from jobcast.config import Workload
from jobcast.functions.text import array_text, tokenize, tool_label
from jobcast.operators import dataset, keywords, modelling, projects, runs, tools, users
from tests.helpers import run, table
from tests.oracle import normalise

CFG = Workload()


def resolved_for(spark, job_rows, aliases, registry=()):
    job_log = table(spark, "job_runs", job_rows)
    catalog = runs.alias_catalog(
        table(spark, "project_aliases", [{"project_id": i, "alias": a} for i, a in aliases]),
        table(spark, "project_registry", [{"project_id": i, "name": n} for i, n in registry]),
    )
    active = runs.active_aliases(catalog, runs.eligible_runs(job_log.where("day <= 2"), CFG))
    return runs.resolve_projects(runs.eligible_runs(job_log, CFG), catalog, active)


def test_resolution_by_direct_id_and_exact_alias(spark):
    rows = [
        run("a", "100001.rf", day=1),
        run("b", "apollo7", day=3),
        run("c", "Apollo7", day=3),
        run("d", "apollo7.x", day=3),
    ]
    got = {(r.row_sha2, r.project_name, r.sub_str) for r in resolved_for(spark, rows, [("100001", "Apollo7")]).collect()}
    assert got == {("a", "100001", "rf"), ("b", "100001", "")}


def test_six_character_alias_passes_both_branches(spark):
    rows = [run("a", "100002", day=1), run("b", "zephyr", day=3)]
    got = sorted(r.project_name for r in resolved_for(spark, rows, [("100002", "zephyr")]).where("row_sha2 = 'b'").collect())
    assert got == ["100002", "zephyr"]


def test_redelivered_runs_collapse(spark):
    rows = [run("a", "100001", day=1), run("a", "100001", day=1), run("a", "100001", day=1)]
    assert resolved_for(spark, rows, []).count() == 1


def test_eligibility_is_exact(spark):
    rows = [
        run("ok", "100001"),
        run("blank", "100001", queue_name="shortq "),
        run("interactive", "100001", queue_name="interq"),
        run("desktop", "100001", job_name="DCV_x"),
        run("lower", "100001", job_name="dcv_desktop"),
        run("nullq", "100001", queue_name=None),
        run("failed", "100001", job_exit_status="EXIT"),
        run("untracked", "100001", job_description="adhoc"),
        run("late", "100001", day=5),
    ]
    window = table(spark, "job_runs", rows).where("day between 1 and 4")
    got = {r.row_sha2 for r in runs.eligible_runs(window, CFG).collect()}
    assert got == {"ok", "blank", "lower"}


def test_job_table_label_spread_and_longest_run(spark):
    rows = [
        run("r1", "100001", job_run_time=10),
        run("r2", "100001", job_run_time=20),
        run("r3", "100001", job_run_time=60),
        run("r4", "100001", job_run_time=5, job_description="other~u1"),
    ]
    jobs = {r.job_description: r for r in runs.job_table(resolved_for(spark, rows, [])).collect()}
    j = jobs["p/job~u1"]
    assert j.row_sha2 == "r3" and j.target_runtime == 30
    assert math.isclose(j.STDEV_runtime, 26.457513, rel_tol=1e-6)
    assert jobs["other~u1"].target_runtime == 5 and jobs["other~u1"].STDEV_runtime is None


def test_longest_run_ties_go_to_smallest_hash(spark):
    rows = [run("b", "100001", job_run_time=50), run("a", "100001", job_run_time=50), run("c", "100001", job_run_time=None)]
    assert runs.job_table(resolved_for(spark, rows, [])).first().row_sha2 == "a"


def test_calendar_keeps_sorted_revisions_without_nulls(spark):
    d = dt.date(2024, 1, 3)
    plan = table(
        spark,
        "project_plan",
        [
            {"project_id": "p", "version_code": "Published", "milestone_code": "M1", "design_revision_code": "A",
             "actual_date": dt.date(2024, 1, 1), "forecast_date": d},
            {"project_id": "p", "version_code": "Published", "milestone_code": "M2", "design_revision_code": None,
             "actual_date": dt.date(2024, 1, 1), "forecast_date": d},
            {"project_id": "p", "version_code": "Published", "milestone_code": "M3", "design_revision_code": "A",
             "actual_date": dt.date(2024, 1, 1), "forecast_date": d},
        ],
    )
    mapping = table(spark, "milestone_map", [{"milestone_code": f"M{i}", "milestone_code_mapping": f"c{i}"} for i in (1, 2, 3)])
    row = projects.milestone_calendar(plan, mapping, CFG).first()
    assert row.design_revision_code == ["A"] and row.milestone_code_mapping == ["c1", "c2", "c3"]


def test_milestone_or_join_pairs_twice_but_not_for_equal_codes(spark):
    plan = table(
        spark,
        "project_plan",
        [
            {"project_id": "p", "version_code": "Published", "milestone_code": "M1", "phase_gate_milestone_code": "M2"},
            {"project_id": "q", "version_code": "Published", "milestone_code": "M1", "phase_gate_milestone_code": "M1"},
            {"project_id": "r", "version_code": "Published", "milestone_code": None, "phase_gate_milestone_code": "M2"},
        ],
    )
    mapping = table(spark, "milestone_map", [{"milestone_code": "M1", "milestone_code_mapping": "a"},
                                             {"milestone_code": "M2", "milestone_code_mapping": "b"}])
    got = sorted((r.project_id, r.milestone_code_mapping) for r in projects.map_milestones(plan, mapping).collect())
    assert got == [("p", "a"), ("p", "b"), ("q", "a"), ("r", "b")]


def _asof_case(spark):
    calendar = spark.createDataFrame(
        [("p", dt.date(2024, 1, 1), ["a"], []), ("p", dt.date(2024, 1, 3), ["b"], []), ("p", None, ["z"], [])],
        "project_id string, forecast_date date, milestone_code_mapping array<string>, design_revision_code array<string>",
    )
    jobs = spark.createDataFrame(
        [("j1", "p", dt.date(2023, 12, 31)), ("j2", "p", dt.date(2024, 1, 2)), ("j3", "p", dt.date(2024, 1, 3)),
         ("j4", None, dt.date(2024, 1, 3))],
        "job_description string, project_name string, start_date date",
    )
    return jobs, calendar


def test_asof_milestone_is_backward_and_inclusive(spark):
    jobs, calendar = _asof_case(spark)
    got = {r.job_description: r.milestone_code_mapping for r in projects.attach_milestone_asof(jobs, calendar).collect()}
    assert got == {"j1": None, "j2": ["a"], "j3": ["b"], "j4": None}


def test_asof_intervals_equal_join_then_rank(spark):
    jobs, calendar = _asof_case(spark)
    fast = projects.attach_milestone_asof(jobs, calendar)
    cal = calendar.where("forecast_date is not null").withColumnRenamed("project_id", "_p")
    plain = (
        jobs.join(cal, (F.col("project_name") == F.col("_p")) & (F.col("forecast_date") <= F.col("start_date")), "left")
        .withColumn("rk", F.row_number().over(Window.partitionBy("job_description").orderBy(F.desc("forecast_date"))))
        .where("rk = 1")
    )
    assert sorted((r.job_description, r.milestone_forecast_date) for r in fast.collect()) == sorted(
        (r.job_description, r.forecast_date) for r in plain.collect()
    )


def test_user_missing_from_latest_snapshot_has_no_profile(spark):
    old, new = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 8)
    directory = table(spark, "staff_directory", [
        {"user_name": "x", "ingested_at": old, "city": "A", "country": "C", "sitecode": "s", "identitystatus": "Active", "identitytype": "E"},
        {"user_name": "y", "ingested_at": old, "city": "A", "country": "C", "sitecode": "s", "identitystatus": "Active", "identitytype": "E"},
        {"user_name": "y", "ingested_at": new, "city": "B", "country": "C", "sitecode": "s", "identitystatus": "Active", "identitytype": "E"},
    ])
    job_users = spark.createDataFrame([("x",), ("y",)], "user_name string")
    latest = users.latest_directory(directory, job_users)
    assert [r.user_name for r in latest.collect()] == ["y"]
    leavers = users.directory_leavers(directory).collect()
    assert [(r.user_name, r.last_seen) for r in leavers] == [("x", old)]
    changes = users.directory_changes(directory).collect()
    assert [(r.user_name, r.changed) for r in changes] == [("y", ["city"])]


def test_skill_sets_keep_null_last(spark):
    alloc = table(spark, "allocations", [
        {"user_name": "u", "skills": None, "job_classification": "E"},
        {"user_name": "u", "skills": "b", "job_classification": "E"},
        {"user_name": "u", "skills": "a", "job_classification": None},
        {"user_name": "u", "skills": "a", "job_classification": None},
    ])
    row = users.user_skill_sets(alloc, spark.createDataFrame([("u",)], "user_name string")).first()
    assert row.user_skills == ["a", "b", None] and row.job_class == ["E", None]


def test_rolling_mean_spans_active_days(spark):
    days = [dt.date(2024, 1, d) for d in (1, 2, 5, 6, 9, 12, 13, 20)]
    daily = spark.createDataFrame(
        [("p", "u", d, float(i + 1)) for i, d in enumerate(days)],
        "project_name string, user_name string, start_date date, avg_runtime_per_day_for_user double",
    )
    got = [r.moving_average for r in users.rolling_runtime_mean(daily).orderBy("start_date").collect()]
    assert got == [1, 1.5, 2, 2.5, 3, 3.5, 4, 5]


def test_tool_events_parse_vendor_and_tool(spark):
    log = table(spark, "tool_log", [
        {"user_name": "u", "job_description": "j~u", "package": "acme-sim-2.1", "year": 2024, "month": 1},
        {"user_name": "u", "job_description": "j~u", "package": "solo", "year": 2024, "month": 1},
        {"user_name": "u", "job_description": "j~u", "package": None, "year": 2024, "month": 1},
        {"user_name": "u", "job_description": "adhoc", "package": "acme-x-1", "year": 2024, "month": 1},
    ])
    got = [(r.vendor, r.tool) for r in tools.tool_events(log, CFG).collect()]
    assert got == [("acme", "sim")]


def test_description_merge_crosses_users(spark):
    project = spark.createDataFrame([("d", "u1"), ("d", "u2")], "job_description string, user_name string")
    user = spark.createDataFrame(
        [("d", "u1", *[None] * 11, 1.0), ("d", "u2", *[None] * 11, 2.0)],
        "job_description string, user_name string, bl string, pl string, mag string, city string, country string, "
        "directmanagerid string, sitecode string, identitystatus string, identitytype string, "
        "user_skills array<string>, job_class array<string>, moving_average double",
    )
    tool = spark.createDataFrame([("d", "u1", ["t"], ["v"]), ("d", "u2", ["t"], ["v"])],
                                 "job_description string, user_name string, tool array<string>, vendor array<string>")
    assert dataset.merge_features(project, user, tool, ("job_description",)).count() == 8
    assert dataset.merge_features(project, user, tool, ("job_description", "user_name")).count() == 2


def test_description_of_many_users_is_merged_in_several_tasks(spark):
    users_ = [f"u{i}" for i in range(24)]
    rows = [("hot", u) for u in users_] + [("own", "u0"), (None, "u1")]
    project = spark.createDataFrame(rows, "job_description string, user_name string")
    empty = [F.lit(None).cast("string").alias(c) for c in dataset.USER_SIDE[:-1]]
    user = project.select("job_description", *empty, F.substring("user_name", 2, 9).cast("double").alias("moving_average"))
    tool = project.select("job_description", F.array("user_name").alias("tool"), F.array(F.lit("v")).alias("vendor"))
    # broadcasts and merged partitions would hide where the rows of a key go
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        merged = dataset.merge_features(project, user, tool, ("job_description",))
        got = merged.withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    hot = [r for r in got if r.job_description == "hot"]
    assert len({(r.user_name, r.moving_average, r.tool[0]) for r in hot}) == len(hot) == 24**3
    assert len({r.task for r in hot}) > 1
    assert sorted((r.job_description or "", r.moving_average, r.tool) for r in got if r.job_description != "hot") == [
        ("", None, None), ("own", 0.0, ["u0"])]


def test_cap_and_fill(spark):
    merged = spark.createDataFrame(
        [(2419200.0, None, None, None, None), (2419201.0, 1.0, 1024.0, 2, ["a"]), (None, 1.0, 1.0, 1, ["a"])],
        "target_runtime double, STDEV_runtime double, mem_req double, num_slots int, user_skills array<string>",
    )
    for c in dataset.TEXT_DEFAULTS + ("milestone_code_mapping",):
        merged = merged.withColumn(c, F.lit(None).cast("array<string>" if c == "milestone_code_mapping" else "string"))
    rows = dataset.training_rows(merged, CFG).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.STDEV_runtime, r.mem_req, r.num_slots, r.user_skills, r.user_name) == (0.0, 0.0, 1, "Not_mentioned", "Not_mentioned")


def test_array_text_writes_nulls(spark):
    row = spark.createDataFrame([(["a", None, "b"],)], "x array<string>").select(array_text(F.col("x"), "-").alias("t")).first()
    assert row.t == "[a, null, b]"


def test_split_by_latest_start_day(spark):
    def t(d, h=10):
        return dt.datetime(2024, 1, d, h)

    rows = spark.createDataFrame(
        [("a", t(2), t(3)), ("b", t(3), t(4)), ("c", t(4), t(5))],
        "row_sha2 string, start_time_gmt timestamp_ntz, finish_time_gmt timestamp_ntz",
    )
    got = {r.row_sha2: r.split for r in rows.withColumn("split", dataset.split_column(rows)).collect()}
    assert got == {"a": "train", "b": None, "c": "test"}


def test_tokenize_keeps_unicode_words(spark):
    row = spark.createDataFrame([("run_sim2 -x /a/Größe.tcl",), (None,)], "c string").select(tokenize(F.col("c")).alias("t")).collect()
    assert row[0].t == ["run", "sim", "Größe", "tcl"] and row[1].t is None


def test_tool_label(spark):
    row = spark.createDataFrame([([" b", "a", "b"],)], "t array<string>").select(tool_label(F.col("t")).alias("l")).first()
    assert row.l == "a@b"


def test_frequency_threshold_is_strict(spark):
    labelled = spark.createDataFrame([(["x"],)] * 200 + [(["y"],)] * 201, "tool array<string>")
    got = [(r.tool, r.rows) for r in keywords.frequent_tools(labelled, 200).collect()]
    assert got == [("y", 201)]


def test_character_set_match_of_labels(spark):
    labels = spark.createDataFrame([("cab@x",), ("ab",)], "tool_list string")
    tools_ = spark.createDataFrame([("abc",)], "tool string")
    got = [r.tool_list for r in keywords.match_labels(labels, tools_, CFG).collect()]
    assert got == ["cab@x"]
    # an empty tool name asks for no character
    unnamed = spark.createDataFrame([("",)], "tool string")
    got = {r.tool_list for r in keywords.match_labels(labels, unnamed, CFG).collect()}
    assert got == {"cab@x", "ab"}
    # exact matching needs the tool itself in the label
    exact = spark.createDataFrame([("cab@x",), ("abc@x",)], "tool_list string")
    got = [r.tool_list for r in keywords.match_labels(exact, tools_, Workload(tool_match="exact")).collect()]
    assert got == ["abc@x"]


def test_precision_threshold_is_strict(spark):
    rows = [("w cmd", "t@z")] * 17 + [("w cmd", "other")] * 3 + [("v cmd", "t")] * 18 + [("v cmd", "other")] * 2
    labelled = spark.createDataFrame(rows, "job_cmd string, tool_list string")
    candidates = spark.createDataFrame([("t", "w"), ("t", "v")], "tool string, word string")
    prec = {r.word: (r.with_word, r.with_tool) for r in keywords.keyword_precision(labelled, candidates).collect()}
    assert prec == {"w": (20, 17), "v": (20, 18)}
    tools_ = spark.createDataFrame([("t",)], "tool string")
    learned = keywords.keyword_dictionary(tools_, keywords.keyword_precision(labelled, candidates), 0.85)
    assert sorted(r.keyword for r in learned.collect()) == ["t", "v"]


def test_words_are_found_inside_longer_words(spark):
    rows = [("resimulate -x", "t"), ("sim/resim", "t@z"), ("Simple", "z"), ("s-i-m", "t"), (None, "t"), ("größte_", "t")]
    labelled = spark.createDataFrame(rows, "job_cmd string, tool_list string")
    words = ["sim", "simulate", "öß", "im", "none"]
    candidates = spark.createDataFrame([(t, w) for t in "tz" for w in words], "tool string, word string")
    got = {(r.tool, r.word): (r.with_word, r.with_tool) for r in keywords.keyword_precision(labelled, candidates).collect()}
    want = {}
    for tool in "tz":
        for word in words:
            hits = [label.split("@") for cmd, label in rows if cmd and word in cmd]
            if hits:
                want[tool, word] = (len(hits), sum(tool in label for label in hits))
    assert got == want


def test_tagging_matches_whole_tokens(spark):
    owners = spark.createDataFrame([("sim", "beta"), ("syn", "alpha")], "keyword string, tool string")
    rows = spark.createDataFrame([("sim syn",), ("simulate",), (None,)], "job_cmd string")
    got = sorted((r.job_cmd or "", r.tool_extracted) for r in keywords.tag_commands(rows, owners).collect())
    assert got == [("", "None"), ("sim syn", "alpha@beta"), ("simulate", "None")]


def test_log_label_restores_one_second_high(spark):
    row = spark.createDataFrame([(99.0,)], "y double").select(
        modelling.restore_label(modelling.log_label(F.col("y"))).alias("r"),
        modelling.restore_label(modelling.log_label(F.col("y")), exact=True).alias("e"),
    ).first()
    assert math.isclose(row.r, 100.0) and math.isclose(row.e, 99.0)


def test_regression_metrics(spark):
    scored = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], "target_runtime double, prediction double")
    m = modelling.regression_metrics(scored).first()
    assert math.isclose(m.r2, -1.0) and math.isclose(m.rmse, 1.1547005, rel_tol=1e-6) and math.isclose(m.mae, 2 / 3)
    const = spark.createDataFrame([(2.0, 1.0), (2.0, 3.0)], "target_runtime double, prediction double")
    assert modelling.regression_metrics(const).first().r2 is None


def test_results_survive_repartitioning(spark, mid_root):
    from jobcast.plans.workload import RuntimeWorkload

    w = RuntimeWorkload(spark, mid_root)
    base = normalise(runs.job_table(w.resolved).collect())
    shuffled = normalise(runs.job_table(w.resolved.repartition(13, "row_sha2")).collect())
    assert base == shuffled


def test_runtime_drift_against_plain_sql(spark, mid_root):
    from jobcast.plans import log
    from tests.oracle import duck

    got = {
        (r.cluster_name, r.queue_name, r.start_date): r
        for r in log.runtime_drift(spark, mid_root).collect()
    }
    con = duck(mid_root)
    want = con.execute("""
        WITH runs AS (SELECT * FROM job_runs QUALIFY row_number() OVER (PARTITION BY row_sha2) = 1),
        daily AS (
            SELECT cluster_name, queue_name, CAST(start_time_gmt AS DATE) AS d, count(*) AS runs,
                   avg(job_run_time) AS m, list_sort(list(job_run_time) FILTER (WHERE job_run_time IS NOT NULL)) AS v
            FROM runs GROUP BY 1, 2, 3
        )
        SELECT cluster_name, queue_name, d, runs, m, v,
               avg(m) OVER (PARTITION BY cluster_name, queue_name ORDER BY d ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
        FROM daily
    """).fetchall()
    assert len(got) == len(want)
    for cluster, queue, d, n, mean, values, trailing in want:
        r = got[(cluster, queue, d)]
        assert r.runs == n
        assert (r.mean_runtime is None and mean is None) or math.isclose(r.mean_runtime, mean, rel_tol=1e-9)
        assert (r.trailing_mean is None and trailing is None) or math.isclose(r.trailing_mean, trailing, rel_tol=1e-9)
        if values:
            rank = values.index(r.p90_runtime) + 1 if r.p90_runtime in values else -1
            assert abs(rank - math.ceil(0.9 * len(values))) <= max(1, 0.01 * len(values))


def test_job_table_with_hot_job_and_hot_copies(spark):
    """One job holds most runs, one run is delivered many times, one project dominates."""
    import statistics

    rows = [run(f"h{i:04d}", "100001", job_run_time=100 + i) for i in range(300)]
    rows += [run("copy", "100001", job_run_time=7, job_description="other~u1")] * 150
    rows += [run(f"s{i}", "100002", job_run_time=i, job_description=f"small{i}~u1") for i in range(20)]
    resolved = resolved_for(spark, rows, []).repartition(7)
    jobs = {r.job_description: r for r in runs.job_table(resolved).collect()}
    hot = jobs["p/job~u1"]
    runtimes = [100 + i for i in range(300)]
    assert hot.row_sha2 == "h0299" and hot.job_run_time == 399
    assert math.isclose(hot.target_runtime, statistics.mean(runtimes))
    assert math.isclose(hot.STDEV_runtime, statistics.stdev(runtimes))
    assert jobs["other~u1"].target_runtime == 7 and jobs["other~u1"].STDEV_runtime is None
    assert len(jobs) == 22


def test_commands_that_differ_in_numbers_are_counted_as_one(spark):
    """Made-up commands with the same words take one row beside a job log of any length."""
    labelled = spark.range(500).selectExpr("concat('run_sim -seed ', id) AS job_cmd", "array('sim') AS tool", "'sim' AS tool_list")
    candidates = spark.createDataFrame([("sim", "run"), ("other", "si")], "tool string, word string")
    precision = keywords.keyword_precision(labelled, candidates)
    assert sorted(tuple(r) for r in precision.collect()) == [("other", "si", 500, 0, 0.0), ("sim", "run", 500, 500, 1.0)]
    commands = [f for f in precision.inputFiles() if "/commands/" in f]
    assert commands and spark.read.parquet(*commands).count() == 1
