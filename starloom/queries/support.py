"""Temporary tables and archived inputs for the built-in jobs."""

from pyspark.sql import DataFrame, SparkSession

from starloom.runtime.scratch import new_scratch_path
from starloom.sinks.table import Table
from starloom.sources.archive import Archive
from starloom.sources.feeds import FEEDS
from starloom.staging.area import StagingArea, StagingOptions
from starloom.warehouse.options import LoadOptions
from starloom.warehouse.store import Warehouse


def create_temp_table(spark: SparkSession, name: str) -> Table:
    """Return a table handle at a new scratch path. The table does not exist until written."""
    return Table(spark, new_scratch_path(spark, name))


def create_temp_staging(spark: SparkSession) -> StagingArea:
    """Return an empty staging area. Pickle is allowed as archives hold trusted in-house files."""
    return StagingArea(
        spark, new_scratch_path(spark, "staging"), StagingOptions(allow_pickle=True)
    )


def create_temp_warehouse(spark: SparkSession, **options: object) -> Warehouse:
    """Return an empty warehouse with the given `LoadOptions`."""
    return Warehouse(
        spark, new_scratch_path(spark, "warehouse"), LoadOptions(**options)
    )


class ArchivedFeeds:
    """Archive feeds by name. Merchant and staff feeds are file-only and are staged on demand."""

    _ROSTERS = ("merchant_data", "staff_data")

    def __init__(self, spark: SparkSession, data_dir: str):
        self._archive = Archive(spark, data_dir)
        self._staging = create_temp_staging(spark)

    def __getitem__(self, feed_name: str) -> DataFrame:
        if feed_name not in self._ROSTERS:
            return self._archive[feed_name]
        self._staging.stage(FEEDS[feed_name], self._archive.delivery())
        return self._staging[feed_name]
