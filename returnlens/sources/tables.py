"""Parquet I/O for fixed-schema input tables and job output tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nanvl
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from returnlens.schema import TABLE_SCHEMAS

# Process a backlog in micro-batches of about this size to limit reprocessing after a crash.
BYTES_PER_BATCH = 64 * 2**30

# Loaders write transactions here so that their output directory can be the input directory of other jobs.
TRANSACTIONS_FOLDER = "shop_transactions.parquet"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns, since Spark's aggregates skip null but not NaN."""
    double_cols = [name for name, data_type in df.dtypes if data_type == "double"]
    return df.withColumns(
        {name: nanvl(name, lit(None).cast("double")) for name in double_cols}
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name``, which may be a single Parquet file or a directory."""
    schema = TABLE_SCHEMAS[name]
    return nan_to_null(
        spark.read.schema(schema)
        .parquet(f"{data_dir}/{name}.parquet")
        .select(*schema.fieldNames())
    )


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_transactions")


def read_stored_schema(spark: SparkSession, data_dir: str, name: str) -> StructType:
    """Return the actual schema stored in an input table's Parquet files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet").schema


def build_file_stream_reader(
    spark: SparkSession, split_backlog: bool = True
) -> DataStreamReader:
    """Build a stream reader that picks up new files of any age. By default Spark ignores files over a week old."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
        if split_backlog
        else reader
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, split_backlog: bool = True
) -> DataFrame:
    """Read the input table ``name`` as a streaming file source."""
    reader = build_file_stream_reader(spark, split_backlog).schema(TABLE_SCHEMAS[name])
    # A plain path must be a directory; a glob also matches a single-file table.
    return nan_to_null(reader.parquet(f"{data_dir}/{{{name}}}.parquet"))


def materialize_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet, and read it back."""
    # Restarts rely on the _SUCCESS marker, which some clusters disable.
    df.write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which has size statistics and needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
