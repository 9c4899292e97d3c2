"""CSV exports that other tools can read back unchanged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.columns import exact_column, feed_columns, normalize_nulls
from starloom.sinks.plain import PlainTable


class CsvExport(PlainTable):
    """A directory containing only the latest export: UTF-8 CSV with a header and doubled quotes."""

    file_format = "csv"
    # Spark's defaults would trim values, escape quotes with backslashes and split quoted lines.
    file_options = {
        "header": True,
        "escape": '"',
        "lineSep": "\n",
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }


def export_distinct_rows(df: DataFrame, path: str) -> CsvExport:
    """Overwrite the export at `path` with the feed columns of `df`, dropping duplicate rows.

    Null, NaN and empty strings all export as an empty field, so they are normalized to null first.
    """
    feed_df = normalize_nulls(df.select(*map(exact_column, feed_columns(df))))
    string_columns = [
        name for name, data_type in feed_df.dtypes if data_type == "string"
    ]
    normalized_df = feed_df.withColumns(
        {name: F.nullif(exact_column(name), F.lit("")) for name in string_columns}
    )
    export = CsvExport(df.sparkSession, path)
    export.replace(normalized_df.distinct())
    return export
