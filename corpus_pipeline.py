"""From raw documents to token ids: quality rules, line dedup, near-dedup, source mixing and encoding.

    spark-submit corpus_pipeline.py INPUT_DIR OUTPUT_DIR

``INPUT_DIR`` must contain the ``documents`` and ``labels`` tables. Every stage except the last preserves
its input columns, regardless of their names. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from returnlens.llm.boilerplate import drop_boilerplate
from returnlens.llm.mixing import cyclic_weights, mix, explode_copies
from returnlens.llm.near_duplicates import group_near_duplicates
from returnlens.llm.quality import QualityModel
from returnlens.llm.queries import SOURCE_WEIGHT_CYCLE, default_tokenizer
from returnlens.llm.tables import read_corpus_table
from returnlens.session import build_session
from returnlens.sources.tables import materialize_table
from returnlens.workspace import resolve_output_dir

_READ_COLUMNS = ("doc_id", "text", "source")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality model on the input tables and drop rejected documents, including null and empty texts."""
    model = QualityModel.fit(
        *[read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")]
    )
    return _restore_columns(
        model.apply(_mask_passthrough_columns(docs)).where("kept"), docs
    )


def remove_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove each source's boilerplate lines and recompute ``n_chars``. No documents are dropped."""
    cleaned_df = _restore_columns(
        drop_boilerplate(_mask_passthrough_columns(docs)), docs
    )
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the least id of every group of exact or near copies, and one of repeated rows."""
    return _restore_columns(
        group_near_duplicates(_mask_passthrough_columns(docs)).where("kept"), docs
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Copies share the same ``doc_id``."""
    return _restore_columns(
        explode_copies(
            mix(
                _mask_passthrough_columns(docs),
                cyclic_weights(docs, SOURCE_WEIGHT_CYCLE),
            )
        ),
        docs,
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each input row, returning ``doc_id``, ``source``, token ``ids`` and ``n_tokens``."""
    encoded_df = docs.select(
        "doc_id", "source", default_tokenizer().encode(col("text")).alias("ids")
    )
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_boilerplate_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each writes Parquet to its own subdirectory for the next stage to read."""
    base_dir = resolve_output_dir(spark, output_dir, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir), f"{base_dir}/{name}")
    return docs


def _mask_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Rename passthrough columns so that operator output columns cannot overwrite them."""
    return docs.toDF(
        *[
            name if name in _READ_COLUMNS else f"carried_{i}"
            for i, name in enumerate(docs.columns)
        ]
    )


def _restore_columns(result_df: DataFrame, docs: DataFrame) -> DataFrame:
    return result_df.select(*_mask_passthrough_columns(docs).columns).toDF(
        *docs.columns
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.input_dir, arguments.output_dir)
