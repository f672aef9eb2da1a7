"""The runtime workload's intermediate frames, built once per run."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobcast.config import DEFAULT, Workload
from jobcast.operators import dataset, keywords, projects, runs, tools, users
from jobcast.sources import Tables
from jobcast.workspace import Workspace


class RuntimeWorkload:
    """Lazily built, memoised frames over one folder of input tables.

    With ``persist=True`` the frames reused by several later stages (the job
    table, the cleaned and split rows, the keyword dictionary) are written as
    tables in the run's workspace and read back, so every consumer starts
    from the written table instead of recomputing its lineage.  Workloads
    given the same ``workspace`` write these tables once between them.
    """

    def __init__(self, spark: SparkSession, root: str, cfg: Workload = DEFAULT, persist: bool = False,
                 workspace: Workspace | None = None):
        self.spark = spark
        self.cfg = cfg
        self.tables = Tables(spark, root)
        self.persist = persist
        self._workspace = workspace

    @cached_property
    def workspace(self) -> Workspace:
        return self._workspace or Workspace(self.spark)

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        return self.workspace.once(df, name) if self.persist else df

    # -- runs and projects ------------------------------------------------
    @cached_property
    def eligible(self) -> DataFrame:
        return runs.eligible_runs(self.tables.job_log_window(self.cfg), self.cfg)

    @cached_property
    def discovery_runs(self) -> DataFrame:
        window = self.tables.job_log_window(self.cfg, last_day=self.cfg.discovery_last_day)
        return runs.eligible_runs(window, self.cfg)

    @cached_property
    def catalog(self) -> DataFrame:
        return runs.alias_catalog(self.tables.project_aliases, self.tables.project_registry)

    @cached_property
    def active(self) -> DataFrame:
        return runs.active_aliases(self.catalog, self.discovery_runs)

    @cached_property
    def resolved(self) -> DataFrame:
        return runs.resolve_projects(self.eligible, self.catalog, self.active)

    @cached_property
    def job_table(self) -> DataFrame:
        return self._keep(runs.job_table(self.resolved), "job_table")

    @cached_property
    def calendar(self) -> DataFrame:
        return projects.milestone_calendar(self.tables.project_plan, self.tables.milestone_map, self.cfg)

    @cached_property
    def jobs_with_milestone(self) -> DataFrame:
        return projects.attach_milestone_asof(self.job_table, self.calendar)

    @cached_property
    def attributes(self) -> DataFrame:
        return projects.project_attributes(self.tables.projects, self.cfg)

    @cached_property
    def project_features(self) -> DataFrame:
        return projects.attach_project_attributes(self.jobs_with_milestone, self.attributes)

    # -- users --------------------------------------------------------------
    @cached_property
    def job_users(self) -> DataFrame:
        return users.job_users(self.job_table)

    @cached_property
    def skill_sets(self) -> DataFrame:
        return users.user_skill_sets(self.tables.allocations, self.job_users)

    @cached_property
    def latest_directory(self) -> DataFrame:
        return users.latest_directory(self.tables.staff_directory, self.job_users)

    @cached_property
    def profiles(self) -> DataFrame:
        return users.user_profiles(self.latest_directory, self.skill_sets)

    @cached_property
    def daily_mean(self) -> DataFrame:
        return users.daily_mean_runtime(self.job_table)

    @cached_property
    def rolling(self) -> DataFrame:
        return users.rolling_runtime_mean(self.daily_mean)

    @cached_property
    def user_features(self) -> DataFrame:
        return users.user_features(self.job_table, self.profiles, self.rolling)

    # -- tools --------------------------------------------------------------
    @cached_property
    def tool_events(self) -> DataFrame:
        return tools.tool_events(self.tables.tool_log_window(self.cfg), self.cfg)

    @cached_property
    def tool_sets(self) -> DataFrame:
        return tools.tool_sets(self.tool_events)

    @cached_property
    def tool_features(self) -> DataFrame:
        return tools.tool_features(self.job_table, self.tool_sets)

    # -- dataset ------------------------------------------------------------
    @cached_property
    def merged(self) -> DataFrame:
        return dataset.merge_features(
            self.project_features, self.user_features, self.tool_features, self.cfg.merge_keys, self.job_table
        )

    @cached_property
    def training_rows(self) -> DataFrame:
        return dataset.training_rows(self.merged, self.cfg)

    @cached_property
    def split_jobs(self) -> DataFrame:
        """The project half of the cleaned rows, with its split.

        Label and times come from this half, so the rows of neither set are
        dropped before the merge, which multiplies them.  The latest start day
        is read from the job rows, which have the same start times.
        """
        labelled_jobs = self.job_table.where(F.col("target_runtime") <= self.cfg.runtime_cap_seconds)
        capped = dataset.cap_runtime(self.project_features, self.cfg.runtime_cap_seconds)
        return self._keep(dataset.latest_day_split(capped, labelled_jobs), "split_jobs")

    def _all_rows(self, jobs: DataFrame) -> DataFrame:
        """Cleaned merged rows of ``jobs``, the columns that these add to the project half last."""
        merged = dataset.merge_features(jobs, self.user_features, self.tool_features, self.cfg.merge_keys)
        added = [c for c in jobs.columns if c not in self.project_features.columns]
        return dataset.fill_defaults(merged, self.cfg).select(*[c for c in merged.columns if c not in added], *added)

    def counted_rows(self, jobs: DataFrame, user_columns: tuple[str, ...] = (), tool_columns: tuple[str, ...] = ()) -> DataFrame:
        """The same rows with only these columns of the other halves, equal ones held once with their number of ``copies``."""
        merged = dataset.merge_counts(
            jobs, self.user_features, self.tool_features, self.cfg.merge_keys, user_columns, tool_columns)
        return dataset.fill_defaults(merged, self.cfg)

    @cached_property
    def split_rows(self) -> DataFrame:
        """Cleaned rows with their split."""
        return self._all_rows(self.split_jobs)

    @cached_property
    def labelled(self) -> DataFrame:
        train = self.split_jobs.where(F.col("split") == "train")
        return self._keep(keywords.labelled_rows(self.counted_rows(train, tool_columns=("tool",))), "labelled")

    @cached_property
    def frequent_tools(self) -> DataFrame:
        return self._keep(keywords.frequent_tools(self.labelled, self.cfg.min_tool_rows), "frequent_tools")

    @cached_property
    def top_words(self) -> DataFrame:
        return self._keep(keywords.top_words_per_tool(self.labelled, self.frequent_tools, self.cfg), "top_words")

    @cached_property
    def keyword_precision(self) -> DataFrame:
        return keywords.keyword_precision(self.labelled, self.top_words)

    @cached_property
    def keyword_dictionary(self) -> DataFrame:
        learned = keywords.keyword_dictionary(self.frequent_tools, self.keyword_precision, self.cfg.min_precision)
        return self._keep(learned, "keyword_dictionary")

    @cached_property
    def keyword_owner(self) -> DataFrame:
        return keywords.keyword_owner(self.keyword_dictionary)

    @cached_property
    def tagged_jobs(self) -> DataFrame:
        """The project half with split and command-line tool tags."""
        return self._keep(keywords.tag_commands(self.split_jobs, self.keyword_owner), "tagged_jobs")

    @cached_property
    def training_sets(self) -> DataFrame:
        """Cleaned rows with split and command-line tool tags."""
        return self._all_rows(self.tagged_jobs)
