"""Streaming ingestion of CSV export files that land whole, one or more per batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabreg.sources import csv_export
from tabreg.streaming.runner import read_batches, run_to_end


def run_ingest(spark: SparkSession, lines: DataFrame, table: str, quarantine: str, checkpoint: str) -> DataFrame:
    """Parse each batch of whole files; append accepted rows and rejected lines.

    Each batch's rows go to ``<table>/batch_id=<n>`` and its rejects to
    ``<quarantine>/batch_id=<n>``; the checkpoint records which files are
    done, so a restart resumes at the next file without repeating any.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = csv_export.parse_lines(batch).persist()
        try:
            csv_export.accepted(parsed).write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
            csv_export.quarantine(parsed).write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        finally:
            parsed.unpersist()

    run_to_end(lines, sink, checkpoint, output_mode="append")
    return read_ingested(spark, table)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    return read_batches(spark, table, csv_export.ACCEPTED_SCHEMA).drop("batch_id")
