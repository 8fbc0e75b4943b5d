"""Ingestion of the exported CSV files: accepted rows, quarantine, inferred types, profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabreg.session import work_path
from tabreg.sources import csv_export
from tabreg.sources.tables import read_table, write_table

LINES = "student_csv_lines"


def parsed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return csv_export.parse_lines(read_table(spark, folder, LINES))


def csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed student rows of every accepted CSV line, by header name; written as a table."""
    return write_table(csv_export.accepted(parsed_lines(spark, folder)), work_path(spark, "ingested"))


def csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected CSV line with the first reason that applies; written as a table."""
    return write_table(csv_export.quarantine(parsed_lines(spark, folder)), work_path(spark, "quarantine"))


def csv_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Narrowest type of each CSV column over all considered values."""
    return csv_export.infer_types(parsed_lines(spark, folder)).select("column", "data_type", "n_values")


def csv_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Inferred type and empty-field count of each CSV column, in header order."""
    return csv_export.profile(parsed_lines(spark, folder))
