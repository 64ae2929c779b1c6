"""Read raw export files as numbered lines, the input format of the CSV loader."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    shiftright,
    url_decode,
    xxhash64,
)

from returnlens.operators.joins import lookup_join
from returnlens.sources.files import path_depth
from returnlens.sources.tables import build_file_stream_reader
from returnlens.workspace import materialize

# Split on LF only, since a carriage return may be part of a quoted field.
_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}


def read_text_blocks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the lines of all files under ``input_dir``, each with its relative file path and block start offset."""
    return _with_file_metadata(spark.read.text(input_dir, **_OPTIONS), input_dir)


def stream_text_blocks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Streaming version of ``read_text_blocks``. A file is never split across micro-batches."""
    return _with_file_metadata(
        build_file_stream_reader(spark).text(input_dir, **_OPTIONS), input_dir
    )


def number_lines(blocks: DataFrame) -> DataFrame:
    """Add ``line_no`` and a ``line_id`` derived from it and the file name. Input must come directly from a reader.

    Large files are split across tasks, so lines are numbered per block and offset by the cumulative line count.
    """
    block_key = ["file_name", "block_start"]
    lines = materialize(blocks.withColumn("serial", monotonically_increasing_id()))
    block_stats = lines.groupBy(*block_key).agg(
        count("*").alias("n_lines"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("block_start")
    )
    line_offsets = materialize(
        block_stats.select(
            *block_key, (last_line_no - col("last_serial")).alias("shift")
        )
    )
    line_no = (col("serial") + col("shift")).cast("int")
    line_id = shiftright(xxhash64("file_name"), 1) + line_no
    return lookup_join(lines, line_offsets, block_key).select(
        line_id.alias("line_id"), "file_name", line_no.alias("line_no"), "line_text"
    )


def _with_file_metadata(text_df: DataFrame, input_dir: str) -> DataFrame:
    prefix_pattern = (
        rf"^[^/]*(//[^/]*)?/([^/]+/){{0,{path_depth(text_df.sparkSession, input_dir)}}}"
    )
    encoded_path = regexp_replace("_metadata.file_path", prefix_pattern, "")
    relative_path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    return text_df.select(relative_path, "_metadata.file_block_start", "value").toDF(
        "file_name", "block_start", "line_text"
    )
