import duckdb

from returnlens.llm import queries, queries_sql
from returnlens.llm.boilerplate import drop_boilerplate
from tests.comparison import assert_same_rows
from tests.llm.corpora import assert_preserves_other_columns, corpus, edge_case_rows


def test_drops_lines_only_from_hosts_where_they_are_frequent(spark, as_if_large):
    rows = [(n, f"Menu\n\nown {n}\n Menu \r", None) for n in range(3)] + [
        (3, "Menu", None)
    ]
    rows += [
        (10 + n, f"Menu\nown {n}" if n < 3 else f"own {n}", "large") for n in range(6)
    ]
    rows += [(20, "a copied\narticle", "mirror")] * 4 + [
        (21, "again\nagain\nagain", "mirror")
    ]
    cleaned = drop_boilerplate(
        corpus(spark, rows + edge_case_rows()), max_ratio=0.5
    ).collect()

    expected = [(n, f"\nown {n}", 4, 2) for n in range(3)] + [(3, "", 1, 1)]
    expected += [
        (doc_id, text, 0 if text is None else text.count("\n") + 1, 0)
        for doc_id, text, _ in rows[4:] + edge_case_rows()
    ]
    assert_same_rows(
        [(row.doc_id, row.text, row.n_lines, row.n_dropped_lines) for row in cleaned],
        expected,
    )
    assert_preserves_other_columns(cleaned, "n_lines", "n_dropped_lines")


def test_job_matches_reference_sql(spark, medium_data):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS SELECT * FROM '{medium_data}/documents.parquet'"
    )
    actual = queries.texts_without_boilerplate(spark, medium_data).collect()
    assert sum(row.n_dropped_lines for row in actual) > 0
    assert_same_rows(
        actual, connection.sql(queries_sql.TEXTS_WITHOUT_BOILERPLATE).fetchall()
    )


def test_empty_corpus_returns_no_rows(spark):
    assert drop_boilerplate(corpus(spark, [])).isEmpty()
