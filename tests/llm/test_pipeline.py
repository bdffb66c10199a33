import re

import pytest

import corpus_pipeline
from snapdiff.llm import tables
from snapdiff.llm.pieces import decode, load_vocabulary
from tests.llm.corpus import EDGE_CASE_ROWS, frame, random_text, with_clashing_columns
from tests.support import spark_settings


def write_tables(spark, folder, doc_rows, benchmark_rows):
    docs_df = frame(spark, doc_rows).selectExpr(
        "*", "'aa' lang", "string(NULL) source", "bigint(length(text)) n_chars"
    )
    with_clashing_columns(docs_df).write.parquet(f"{folder}/documents.parquet")
    frame(spark, benchmark_rows, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


@pytest.mark.parametrize("broadcast_bytes", [tables.BROADCAST_BYTES, -1])
def test_each_stage_takes_effect_with_and_without_broadcasts(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", broadcast_bytes)
    clean = {100 + seed: random_text(seed, 300) for seed in range(30)}
    benchmark_text = random_text("item", 20)
    boilerplate = random_text("notice", 20)
    injected = {
        # Deliberately corrupted synthetic text.
        200: random_text("junk", 300).replace(" ", "### "),
        201: f"{random_text('a', 200)}\n{boilerplate}",
        202: f"{boilerplate} Again\n{random_text('b', 200)}",
        # Different line breaks let this duplicate bypass line-level deduplication.
        203: clean[100].replace("\n", " "),
        204: f"{random_text('c', 100)} {benchmark_text} {random_text('d', 100)}",
    }
    rows = [*clean.items(), *injected.items(), (101, clean[101]), *EDGE_CASE_ROWS]
    with spark_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        encoded_df = corpus_pipeline.run(
            spark, write_tables(spark, tmp_path, rows, [(1, benchmark_text)])
        )
    actual = encoded_df.select("doc_id", decode("ids", load_vocabulary())).collect()
    assert sorted(map(tuple, actual)) == sorted(
        {**clean, 201: injected[201], 202: random_text("b", 200)}.items()
    )


def test_stages_preserve_schema_on_empty_input(spark, tmp_path):
    folder = write_tables(spark, tmp_path, [], [])
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    results = [stage(spark, docs_df, folder) for _, stage in corpus_pipeline.STAGES]
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    assert all(result.collect() == [] for result in results)


@pytest.mark.parametrize("stage", ["quality_rules", "benchmark_decontamination"])
def test_native_stages_run_no_python_on_executors(
    spark, tmp_path, monkeypatch, capsys, stage
):
    original_write = tables._write
    monkeypatch.setattr(
        tables, "_write", lambda df, folder: df.explain() or original_write(df, folder)
    )
    folder = write_tables(
        spark, tmp_path, [(1, random_text(1, 60))], [(1, random_text(1, 20))]
    )
    dict(corpus_pipeline.STAGES)[stage](
        spark, spark.read.parquet(f"{folder}/documents.parquet"), folder
    ).explain()
    plans = capsys.readouterr().out
    assert "FileScan" in plans and not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plans
    )
