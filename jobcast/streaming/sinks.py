"""Stream sources and idempotent update sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

BATCH_COLUMN = "_batch_id"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless a provider is already configured.

    An explicitly configured provider is left alone, since a checkpoint must
    be resumed with the provider that wrote it.

    De-duplication by row hash keeps one key per distinct run; on-disk state
    lets that grow past executor memory.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def read_landing(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``path`` (a folder, a file, or a glob).

    A folder may be laid out in partition folders.  Streams read folders and
    patterns only, so a single file is given as a pattern of just its name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not any(ch in path for ch in "*?[{"):
        location = spark._jvm.org.apache.hadoop.fs.Path(path)
        files = location.getFileSystem(spark._jsc.hadoopConfiguration())
        if files.exists(location) and files.getFileStatus(location).isFile():
            folder, _, name = path.rpartition("/")
            path = f"{folder}/{{{name}}}"
    return reader.parquet(path)


def append_updates(path: str):
    """foreachBatch writer: append each batch's updated rows, tagged with the batch id.

    A batch re-run after a failure carries the same id and the same rows, so
    readers that keep the newest row per key (``latest_rows``) see it once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH_COLUMN, F.lit(batch_id)).write.mode("append").parquet(path)

    return write


def _newest_per_key(updates: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    values = [c for c in updates.columns if c not in keys and c != BATCH_COLUMN]
    newest = F.max_by(F.struct(*values, F.col(BATCH_COLUMN)), F.col(BATCH_COLUMN))
    return updates.groupBy(*keys).agg(newest.alias("_row")).select(*keys, "_row.*")


def latest_rows(spark: SparkSession, path: str, keys: tuple[str, ...], snapshot: str | None = None) -> DataFrame:
    """Current state of an update table: the newest row per key.

    With ``snapshot`` (written by ``compact_updates``), only updates from
    batches after the snapshot are read beside it.
    """
    updates = spark.read.parquet(path)
    if snapshot is not None:
        base = spark.read.parquet(snapshot)
        covered = base.select(F.max(BATCH_COLUMN)).scalar()
        updates = base.unionByName(updates.where(F.col(BATCH_COLUMN) > covered))
    return _newest_per_key(updates, keys).drop(BATCH_COLUMN)


def compact_updates(spark: SparkSession, path: str, keys: tuple[str, ...], snapshot: str) -> None:
    """Write the newest row per key of an update table, with its batch id, to ``snapshot``.

    Readers given the snapshot skip every batch it covers, so reading the
    state costs one row per key plus the batches since the last compaction.
    ``snapshot`` must be a new folder.
    """
    _newest_per_key(spark.read.parquet(path), keys).write.mode("errorifexists").parquet(snapshot)


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
