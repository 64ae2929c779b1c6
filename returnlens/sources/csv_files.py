"""CSV readers and writers for transaction exports and human-readable reports."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from returnlens.concurrency import map_concurrently
from returnlens.functions.csv_fields import plain_decimal
from returnlens.sources.tables import nan_to_null

# Use RFC 4180 quoting and preserve whitespace. By default Spark escapes with a backslash and trims values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Quoted fields may span lines, so the files are not splittable. Keep each small enough for a single task.
RECORDS_PER_FILE = 1_000_000

Report = DataFrame | Callable[[], DataFrame]


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as CSV, preserving row order. Empty strings are written the same as nulls."""
    if df.isLocal():
        df = df.coalesce(1)
    df = df.withColumns(
        {
            name: plain_decimal(name)
            for name, data_type in df.dtypes
            if data_type == "double"
        }
    )
    writer = df.write.mode("overwrite").options(**_CSV_OPTIONS)
    writer.options(emptyValue="", maxRecordsPerFile=RECORDS_PER_FILE).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the output of ``write_csv``, failing on a header mismatch or a malformed record.

    Without a schema, every column is read as a string.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", enforceSchema=False
    )
    return nan_to_null(reader.csv(path, schema=schema))


def write_reports(
    spark: SparkSession, output_dir: str, reports: Mapping[str, Report]
) -> None:
    """Write the reports concurrently as CSV, each to a subdirectory named after it.

    A report that triggers Spark jobs while being built can be passed as a callable, so those run concurrently too.
    """

    def write_report(name: str) -> None:
        report = reports[name]
        write_csv(
            report if isinstance(report, DataFrame) else report(),
            f"{output_dir}/{name}",
        )

    map_concurrently(spark, write_report, reports)
