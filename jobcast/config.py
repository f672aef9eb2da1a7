"""Workload parameters: date windows, site literals and model thresholds."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Workload:
    """Everything a run of the runtime workload can be tuned by.

    The defaults describe the studied workload: four delivery days of the job
    log on two clusters, the first two of them used to discover which project
    ids are in use, and a month of tool-usage events.
    """

    # Delivery window of the job log, on its (year, month, day) partitions.
    year: int = 2024
    months: tuple[int, ...] = (1,)
    first_day: int = 1
    last_day: int = 4
    # The earlier, shorter window in which directly used project ids are found.
    discovery_last_day: int = 2

    # Which runs are studied.
    clusters: tuple[str, ...] = ("eu-hpc01", "ap-cloud03")
    excluded_queues: tuple[str, ...] = ("interq", "spotq")
    excluded_job_prefix: str = "DCV"
    tracked_marker: str = "~"
    done_status: str = "DONE"

    # Project master data.
    published_version: str = "Published"
    placeholder_project: str = "000000"
    excluded_groups: tuple[str, ...] = (
        "Internal Tools",
        "The Internal Tools",
        "Demo Portfolio",
        "Archive",
    )

    # Tool-usage window, on the tool log's (year, month) partitions.
    tool_year: int = 2024
    tool_months: tuple[int, ...] = (1,)

    # Cleaning.
    runtime_cap_seconds: int = 2_419_200  # 28 days, inclusive
    missing_text: str = "Not_mentioned"

    # Keyword dictionary.
    min_tool_rows: int = 200
    top_words: int = 25
    min_precision: float = 0.85
    # How a row's tool label selects a frequent tool's rows for word counting:
    # "chars" when the label holds every character of the tool (the workload's
    # historical rule), "exact" when the label lists the tool itself.
    tool_match: str = "chars"

    # Feature merge.  The default reproduces the description-only merge;
    # ("job_description", "user_name") keeps features from crossing users.
    merge_keys: tuple[str, ...] = ("job_description",)

    # Model segments by queue name; every other queue is the batch segment.
    short_queue: str = "shortq"
    medium_queue: str = "mediumq"


DEFAULT = Workload()
