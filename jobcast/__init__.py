"""jobcast: job-runtime analytics and forecasting on Spark.

The library turns a compute-cluster job log and its lookup tables into
per-job features (project, milestone, user and tool context), learns a
keyword dictionary that tags command lines with the software tools they use,
and trains and evaluates runtime predictors on a time-based holdout.  Every
step is a DataFrame transformation, so the same code runs on a laptop and on
a cluster.

Layout:

* ``sources``   - declared schemas and readers for the input tables.
* ``functions`` - column expressions (text splitting, labels, local time).
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - composed jobs, each a function of ``(spark, root)``.
* ``streaming`` - incremental versions of the log-facing jobs.
"""

from jobcast.config import Workload

__all__ = ["Workload"]
