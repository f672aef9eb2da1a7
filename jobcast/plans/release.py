"""Tables prepared for release to people outside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobcast.operators.pseudonyms import Pseudonyms, all_names
from jobcast.sources import Tables
from jobcast.workspace import Workspace


def pseudonymised_log(spark: SparkSession, root: str, workspace: Workspace | None = None) -> DataFrame:
    """The job log with every user name replaced, also inside descriptions and commands.

    The workspace gets the job log, the tool log, allocations and the staff
    directory under ``released``, all with the same pseudonyms, and the list of
    names and pseudonyms under ``private``.  Run hashes are replaced too.
    """
    space, tables = workspace or Workspace(spark), Tables(spark, root)
    log, tool_log, allocations, staff = tables.job_runs, tables.tool_log, tables.allocations, tables.staff_directory
    names = all_names((log, "user_name"), (tool_log, "user_name"), (allocations, "user_name"), (staff, "user_name"), (staff, "directmanagerid"))
    codes = Pseudonyms(names)
    codes.names = space.write(names.withColumn("pseudonym", codes.of(F.col("name"))), "private/pseudonyms")

    def release(df: DataFrame, name: str, *columns: str) -> DataFrame:
        return space.write(df.withColumns({c: codes.of(F.col(c)) for c in columns}), f"released/{name}")

    release(codes.in_texts(tool_log, "job_description"), "tool_log", "user_name")
    release(allocations, "allocations", "user_name")
    release(staff, "staff_directory", "user_name", "directmanagerid")
    return release(codes.in_texts(log, "job_description", "job_name", "job_cmd"), "job_runs", "user_name", "row_sha2")
