"""Test the corpus pipeline on synthetic data, and the built-in queries against reference SQL."""

import duckdb
import pytest

import corpus_pipeline
from gaugewatch.llm import queries, queries_sql
from gaugewatch.llm.secret_scan import scan_secrets
from tests.llm.corpora import (
    documents,
    replace_random_words,
    generate_text,
    collect_sorted_tuples,
)

BENCHMARK_TEXT = generate_text(-1, 30)
CLEAN_ROWS = [(n, generate_text(n, 150)) for n in range(2, 100)] + [
    (100, generate_text(100, 30_000))
]
# Synthetic rows that each filter stage must remove, in stage order.
BAD_ROWS_BY_STAGE = [
    [
        *((n, generate_text(n, 80).replace(" ", " | ")) for n in range(200, 215)),
        (215, None),
        (216, ""),
    ],
    [(300, CLEAN_ROWS[0][1]), (301, CLEAN_ROWS[1][1].replace(" ", "", 1))],
    [
        (400, replace_random_words(CLEAN_ROWS[2][1], 0, 2)),
        (401, replace_random_words(CLEAN_ROWS[2][1], 1, 1)),
    ],
    [(500, f"{generate_text(500, 900)} {BENCHMARK_TEXT}")],
]


def write_input_tables(spark, folder, rows):
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        [(0, BENCHMARK_TEXT)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )


def test_each_stage_removes_only_its_target_rows(spark, folder):
    write_input_tables(
        spark,
        folder,
        sum(
            BAD_ROWS_BY_STAGE,
            [*CLEAN_ROWS, CLEAN_ROWS[5], (None, generate_text(0, 99))],
        ),
    )
    docs_df = input_df = queries.read_corpus_table(spark, folder)
    for stage_number, (name, stage) in enumerate(corpus_pipeline.STAGES, start=1):
        assert docs_df.columns == input_df.columns
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        docs_df = spark.read.parquet(f"{folder}/{name}")
        expected = sum(BAD_ROWS_BY_STAGE[stage_number:], CLEAN_ROWS) + [
            CLEAN_ROWS[5]
        ] * (stage_number == 1)
        assert collect_sorted_tuples(docs_df.select("doc_id")) == sorted(
            (doc_id,) for doc_id, _ in expected
        )
    assert all(row.n_tokens == len(row.ids) > 150 for row in docs_df.collect())


def test_empty_corpus_returns_no_rows(spark, folder):
    write_input_tables(spark, folder, [])
    assert corpus_pipeline.run(spark, folder).count() == 0


@pytest.mark.parametrize("name", ["exact_copies", "license_labels", "near_copy_groups"])
def test_query_matches_reference_sql(spark, data_dir, name):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(getattr(queries_sql, name.upper()))
        result_df = getattr(queries, name)(spark, data_dir).select(expected.columns)
        assert collect_sorted_tuples(result_df) == sorted(expected.fetchall())


def test_license_and_secret_scans_use_no_python_udfs(spark, small_dir, capsys):
    queries.license_labels(spark, small_dir).explain()
    scan_secrets(queries.read_corpus_table(spark, small_dir), None).explain()
    plans = capsys.readouterr().out
    assert "Scan parquet" in plans and "Python" not in plans and "Arrow" not in plans
