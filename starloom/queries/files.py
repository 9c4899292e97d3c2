"""Inspect raw files without a predefined schema."""

from pyspark.sql import DataFrame, SparkSession

from starloom.quality.files import file_manifest, repeated_files, schema_drift
from starloom.sources.archive import Archive
from starloom.sources.cells import read_format
from starloom.sources.feeds import FEEDS


def _read_format_cells(
    spark: SparkSession, data_dir: str, file_format: str
) -> DataFrame:
    delivery = Archive(spark, data_dir).delivery()
    return read_format(delivery, file_format, FEEDS.values(), allow_pickle=True).cells


def read_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cells of all CSV files, allowing headers to vary between files."""
    return _read_format_cells(spark, data_dir, "csv").drop("number_value")


def read_html_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cells of the first table in each HTML file."""
    return _read_format_cells(spark, data_dir, "html").drop("number_value")


def read_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cells of all JSON documents, whether record- or column-oriented."""
    return _read_format_cells(spark, data_dir, "json")


def read_parquet_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cells of all Parquet files, allowing schemas to vary between files."""
    return _read_format_cells(spark, data_dir, "parquet")


def read_pickle_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cells of all pickled DataFrames."""
    return _read_format_cells(spark, data_dir, "pickle")


def read_xlsx_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cells of the first sheet in each workbook."""
    return _read_format_cells(spark, data_dir, "xlsx")


def feed_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw files with their feed, format, status, row count and read order."""
    return file_manifest(
        Archive(spark, data_dir).delivery(), FEEDS.values(), allow_pickle=True
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift across each feed's files: headers, missing columns and type changes."""
    return schema_drift(
        Archive(spark, data_dir).delivery(), FEEDS.values(), allow_pickle=True
    )


def repeated_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate staged files within a feed, which cause rows to be double-counted."""
    return repeated_files(
        Archive(spark, data_dir).delivery(), FEEDS.values(), allow_pickle=True
    )
