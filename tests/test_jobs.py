import ast
import glob
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from tessera.operators import graph as G
from tessera.plans import jobs, matrix as matrix_plans, text as text_plans

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def read_lines(folder):
    out = []
    for f in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(f, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def write_text(path, lines):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines))


def test_word_count_job_writes_pairs_and_refuses_existing(spark, tmp_out, sf001):
    out = os.path.join(tmp_out, "wc")
    counts = jobs.run_word_count(spark, f"{sf001}/corpus_lines.parquet", out)
    parsed = dict(ast.literal_eval(x) for x in read_lines(out))
    assert parsed == {r.word: r["count"] for r in counts.collect()}
    assert parsed == {r.word: r["count"] for r in text_plans.word_count_job(spark, sf001).collect()}
    with pytest.raises(FileExistsError):
        jobs.run_word_count(spark, f"{sf001}/corpus_lines.parquet", out)


def test_word_count_stages_folders(spark, tmp_out):
    src = os.path.join(tmp_out, "in.txt")
    write_text(src, ["to be  or not", " to be ", "", "To be, or\tnot"])
    out = os.path.join(tmp_out, "wc")
    jobs.run_word_count_stages(spark, src, out)
    assert sorted(read_lines(out + "_flatMap")) == sorted(
        ["to", "be", "", "or", "not", "", "to", "be", "", "", "To", "be,", "or\tnot"])
    assert len(read_lines(out + "_filter")) == 9
    assert sorted(ast.literal_eval(x) for x in read_lines(out + "_map")).count(("to", 1)) == 2
    assert dict(ast.literal_eval(x) for x in read_lines(out + "_reduceByKey"))["be"] == 2
    with pytest.raises(FileExistsError):
        jobs.run_word_count_stages(spark, src, os.path.join(tmp_out, "wc"))


def test_pagerank_job_from_text(spark, tmp_out):
    src = os.path.join(tmp_out, "graph.dat")
    write_text(src, ["y y", "y a", "a y", "a m", "m a"])
    out = os.path.join(tmp_out, "ranks")
    jobs.run_pagerank(spark, src, out)
    got = dict(ast.literal_eval(x) for x in read_lines(out))
    assert abs(got["y"] - 811 / 2048) < 1e-12 and abs(got["m"] - 1189 / 6144) < 1e-12
    assert all(x.startswith("('") for x in read_lines(out))


def test_command_line_wordcount(tmp_out):
    src = os.path.join(tmp_out, "in.txt")
    write_text(src, ["a b a", "b"])
    out = os.path.join(tmp_out, "out")
    env = dict(os.environ, PYTHONPATH=REPO)
    subprocess.run([sys.executable, "-m", "tessera", "wordcount", src, out], check=True, env=env,
                   capture_output=True, timeout=300)
    assert sorted(read_lines(out)) == ["('a', 2)", "('b', 2)"]


def test_matvec_small_vector_quarantine_and_width_check(spark, tmp_out, sf001):
    out, quarantine = os.path.join(tmp_out, "mv"), os.path.join(tmp_out, "q")
    jobs.run_matvec_small_vector(spark, sf001, out, quarantine)
    rejected = spark.read.parquet(quarantine)
    assert set(r.reason for r in rejected.select("reason").distinct().collect()) <= {"null_row", "ragged"}
    assert spark.read.parquet(out).count() == matrix_plans.matvec_small_vector_job(spark, sf001).count()


def test_width_mismatch_raises(spark, tmp_out, sf001):
    catalog = spark.read.parquet(f"{sf001}/matrix_catalog.parquet").withColumn(
        "n_rows", F.when(F.col("matrix") == "w", F.lit(63)).otherwise(F.col("n_rows")))
    tables = os.path.join(tmp_out, "tables")
    for name in ("dense_rows", "vector_entries"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{tables}/{name}.parquet")
    catalog.write.parquet(f"{tables}/matrix_catalog.parquet")
    with pytest.raises(ValueError):
        matrix_plans.matvec_small_vector_job(spark, tables)


def test_matrix_cells_table_upsert_is_idempotent(spark, tmp_out, sf001):
    cells = spark.read.parquet(f"{sf001}/matrix_cells.parquet")
    catalog = spark.read.parquet(f"{sf001}/matrix_catalog.parquet")
    table, quarantine = os.path.join(tmp_out, "cells"), os.path.join(tmp_out, "bad")
    ordered = cells.orderBy("written_at").collect()
    half = ordered[len(ordered) // 2]["written_at"]
    # Later half first, then the earlier half arrives late: old rows must not win.
    jobs.update_matrix_cells_table(spark, cells.where(F.col("written_at") >= half), catalog, table, quarantine)
    jobs.update_matrix_cells_table(spark, cells.where(F.col("written_at") < half), catalog, table, quarantine)
    want = matrix_plans.matrix_cells_latest(spark, sf001)
    got = jobs.current_matrix_cells(spark, table)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    before = sorted(got.collect())
    jobs.update_matrix_cells_table(spark, cells, catalog, table, quarantine)
    assert sorted(jobs.current_matrix_cells(spark, table).collect()) == before
    rejected = [(r.matrix, r.i, r.j, r.written_at) for r in jobs.rejected_matrix_cells(spark, quarantine).collect()]
    assert len(rejected) == len(set(rejected)) > 0


def test_corpus_table_upsert_by_path(spark, tmp_out, sf001):
    lines = spark.read.parquet(f"{sf001}/corpus_lines.parquet")
    table = os.path.join(tmp_out, "corpus")
    times = sorted({r.loaded_at for r in lines.select("loaded_at").collect()})
    mid = times[len(times) // 2]
    jobs.update_corpus_table(spark, lines.where(F.col("loaded_at") < mid), table)
    jobs.update_corpus_table(spark, lines.where(F.col("loaded_at") >= mid), table)
    jobs.update_corpus_table(spark, lines, table)
    got = jobs.current_corpus_lines(spark, table)
    from tessera.plans.corpus import corpus_latest_versions
    want = corpus_latest_versions(spark, sf001)
    assert sorted(got.select(*want.columns).collect()) == sorted(want.collect())


def test_quarantines_hold_exactly_the_bad_rows(spark, tmp_out, sf001):
    from tessera.plans import corpus as corpus_plans, graph as graph_plans
    q = os.path.join(tmp_out, "edge_q")
    counts = {r.status: r.n_rows for r in jobs.run_edge_line_validation(spark, sf001, q).collect()}
    assert spark.read.parquet(q).count() == sum(n for s, n in counts.items() if s != "ok")

    q = os.path.join(tmp_out, "dense_q")
    counts = {r.status: r.n_rows for r in jobs.run_dense_rows_validation(spark, sf001, q).collect()}
    assert spark.read.parquet(q).agg(F.sum("n_rows")).first()[0] == sum(
        n for s, n in counts.items() if s != "ok")

    q = os.path.join(tmp_out, "cells_q")
    rows = jobs.run_matrix_cells_validation(spark, sf001, q).collect()
    assert spark.read.parquet(q).agg(F.sum("n_rows")).first()[0] == sum(
        r.n_rows for r in rows if r.status != "ok")

    clean, q = os.path.join(tmp_out, "clean"), os.path.join(tmp_out, "lines_q")
    status = jobs.run_corpus_line_validation(spark, sf001, clean, q)
    n_ok = status.where("status = 'ok'").count()
    assert spark.read.parquet(clean).count() == n_ok
    assert spark.read.parquet(q).count() == status.count() - n_ok
    assert sorted(status.collect()) == sorted(corpus_plans.corpus_line_validation(spark, sf001).collect())

    out, q = os.path.join(tmp_out, "edges"), os.path.join(tmp_out, "not_edges")
    jobs.run_edge_list_parse(spark, sf001, out, q)
    total = spark.read.parquet(f"{sf001}/edge_lines.parquet").count()
    assert spark.read.parquet(out).count() + spark.read.parquet(q).count() == total
    assert spark.read.parquet(out).count() == graph_plans.edge_list_parse(spark, sf001).count()
