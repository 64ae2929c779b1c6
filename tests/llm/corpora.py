"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from returnlens.sources.tables import create_local_df

# Names that collide with the operators' intermediate and output columns.
COLLIDING_COLUMNS = (
    "row number node key keys group it a b rank host host_0 lines left_0 plan_0 source_0 measures_0 scan_0 cuts_0 "
    "verdict verdict_0 quality toxic weight query_id Size kept score spans copies n_words n_lines class_id"
).split()


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    word_ids = [int(vocab_size ** rng.random()) for _ in range(n_words)]
    return " ".join(
        str(word_id).translate(str.maketrans("0123456789", "etaonisrhé"))
        for word_id in word_ids
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, empty, blank and very long text, and duplicate IDs and rows."""
    return [
        (-1, None, "web"),
        (-2, "", "web"),
        (-3, " \n\t\n", None),
        (None, generate_text(-4, 120), "web"),
        (-5, generate_text(9005, 60_000), None),
        (-6, f"🎁 {generate_text(9006, 150)}", "web"),
        (-6, f"🎁 {generate_text(9006, 150)}", "web"),
        (-6, generate_text(9007, 30), ""),
    ]


def corpus(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a three-partition DataFrame from (doc_id, text, source) rows and add the ``COLLIDING_COLUMNS``."""
    docs = create_local_df(
        spark, rows, "doc_id long, text string, source string"
    ).repartition(3)
    return docs.withColumns({name: lit(name) for name in COLLIDING_COLUMNS})


def assert_preserves_other_columns(rows: Sequence[Row], *added_columns: str) -> None:
    other_columns = [
        name for name in COLLIDING_COLUMNS if name.lower() not in added_columns
    ]
    for row in rows:
        assert sorted(row.__fields__) == sorted(
            {"doc_id", "text", "source", *other_columns, *added_columns}
        )
        assert [row[name] for name in other_columns] == other_columns


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
    )


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
