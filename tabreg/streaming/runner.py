"""Running a stream to completion with an idempotent batch sink."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabreg.sources.tables import table_path

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def table_stream(spark: SparkSession, folder: str, name: str, schema: StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table ``<folder>/<name>.parquet``, one file or a folder of files, read as a stream."""
    table = spark.read.parquet(table_path(folder, name))
    schema = schema or table.schema
    if not all(path.endswith(f"/{name}.parquet") for path in table.inputFiles()):
        return folder_stream(spark, table_path(folder, name), schema, max_files_per_trigger)
    reader = spark.readStream.schema(schema).option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def folder_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None,
                  ) -> DataFrame:
    """Parquet files landing in ``path`` read as a stream, whole files per batch."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def use_scalable_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def batch_writer(out: str, transform: Callable[[DataFrame, int], DataFrame] | None = None):
    """foreachBatch function writing each batch to its own overwritten folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch, batch_id) if transform else batch
        rows.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return write


def run_to_end(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "append", name: str | None = None) -> None:
    """Process everything available now, then stop."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()


def read_batches(spark: SparkSession, out: str, schema: StructType | str | None = None) -> DataFrame:
    """All written batches, with their ``batch_id``; empty if nothing was written."""
    try:
        return spark.read.parquet(out)
    except AnalysisException as error:
        if schema is None or error.getCondition() != "PATH_NOT_FOUND":
            raise
        s = spark.createDataFrame([], schema)
        return s.withColumn("batch_id", F.lit(0))


def latest_per_key(rows: DataFrame, key: str) -> DataFrame:
    """For an update-mode sink: each key's row from its latest batch."""
    cols = [c for c in rows.columns if c not in (key, "batch_id")]
    packed = rows.groupBy(key).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("r"))
    return packed.select(key, "r.*")
