"""Where jobs write intermediate tables, and how they cut lineage.

Intermediate results (the job table, the keyword dictionary, train and test
sets, fitted models) are written as Parquet tables under the shared folder
the cluster names in ``spark.checkpoint.dir``.  Reading a written table back
cuts the lineage, so a lost executor costs a re-read rather than a
re-computation of everything upstream.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    On a local master with no folder configured, a fresh temporary folder is
    created and registered as the checkpoint folder; on a cluster a missing
    setting is an error, since a machine-local folder would not be shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="jobcast-")
        spark.sparkContext.setCheckpointDir(root)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


class Workspace:
    """A folder of its own under the shared root for one run of a job."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.made_here = path is None
        self.path = (path or f"{shared_root(spark)}/jobcast-{uuid.uuid4().hex}").rstrip("/")
        self._kept: dict[str, DataFrame] = {}

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    def write(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write ``df`` as a Parquet table and return the table read back."""
        path = self.table_path(name)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def once(self, df: DataFrame, name: str) -> DataFrame:
        """The table ``name``, written from ``df`` unless this workspace already holds it.

        Jobs that share a workspace share its tables, so they must read the
        same inputs with the same settings.
        """
        if name not in self._kept:
            self._kept[name] = self.write(df, name)
        return self._kept[name]

    def discard(self) -> None:
        """Delete the folder that this workspace made for itself, with all its tables.

        A folder that the caller named is the caller's and stays.
        """
        if self.made_here:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
            self._kept.clear()
