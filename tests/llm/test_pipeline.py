from collections import Counter

import pandas as pd
import pyarrow as pa

import corpus_pipeline
from returnlens.llm.queries import default_tokenizer
from tests.llm.corpora import COLLIDING_COLUMNS, corpus, edge_case_rows, generate_text


def run_pipeline_on_rows(spark, rows: list[tuple], data_dir) -> dict[str, pd.DataFrame]:
    docs_df = corpus(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    pd.DataFrame({"doc_id": range(60), "quality": [1] * 40 + [0] * 20}).to_parquet(
        data_dir / "labels.parquet"
    )
    corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out"))
    outputs = {
        name: spark.read.parquet(str(data_dir / "out" / name))
        for name, _ in corpus_pipeline.STAGES
    }
    assert all(
        output_df.dtypes == docs_df.dtypes for output_df in list(outputs.values())[:-1]
    )
    return {
        name: output_df.fillna({"doc_id": -4}).toPandas()
        for name, output_df in outputs.items()
    }


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    high_quality_rows = [
        (n, f"Home | Contact\n{generate_text(100 + n, 2000)}", "blog")
        for n in range(40)
    ]
    low_quality_rows = [
        (n, generate_text(n, 80).replace(" ", "### "), "blog") for n in range(40, 70)
    ]
    near_duplicate = (70, f"{generate_text(100, 2000)} and a new ending", "blog")
    outputs = run_pipeline_on_rows(
        spark,
        [*high_quality_rows, *low_quality_rows, near_duplicate, *edge_case_rows()],
        tmp_path,
    )

    expected_doc_ids = [-6, -6, -5, -4, *range(40)]
    assert (
        sorted(outputs["quality_rules"].doc_id)
        == sorted(outputs["line_dedup"].doc_id)
        == [-6, *expected_doc_ids, 70]
    )
    assert not outputs["line_dedup"].text.str.contains("Home").any()
    assert (outputs["line_dedup"].n_chars == outputs["line_dedup"].text.str.len()).all()
    assert sorted(outputs["near_dedup"].doc_id) == expected_doc_ids

    mixed_pdf = outputs["source_mixing"]
    encoded_pdf = outputs["bpe_encoding"]
    assert (
        Counter(mixed_pdf.doc_id)[-4] == 3 and (mixed_pdf.source == "blog").sum() == 46
    )
    assert (mixed_pdf[COLLIDING_COLUMNS] == COLLIDING_COLUMNS).all(axis=None)
    decoded = (
        default_tokenizer()
        .decode_batch(pa.array(list(encoded_pdf.ids), pa.list_(pa.int32())))
        .to_pylist()
    )
    assert sorted(zip(encoded_pdf.doc_id, decoded)) == sorted(
        zip(mixed_pdf.doc_id, mixed_pdf.text.str.encode("utf-8"))
    )


def test_every_stage_handles_empty_corpus(spark, tmp_path):
    assert all(
        output_pdf.empty
        for output_pdf in run_pipeline_on_rows(spark, [], tmp_path).values()
    )
