"""Streams whose files arrive out of time order."""

import datetime as dt

from tessera.streaming import corpus, edges
from tessera.streaming.common import run_available

DAYS = [80, 90, 1, 90, 1]  # the third file is far older than those before it; the last two repeat rows


def moment(day):
    return dt.datetime(2026, 1, 1) + dt.timedelta(days=day)


def test_late_lines_arrive_exactly_once(spark, tmp_path):
    source, table, checkpoint = (str(tmp_path / n) for n in ("in", "table", "checkpoint"))
    for day in DAYS:
        rows = [(f"f{day}", 1, "some words", moment(day))]
        spark.createDataFrame(rows, corpus.LINES_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        run_available(corpus.start_corpus_ingest_stream(spark, source, table, checkpoint))
    got = [r.path for r in corpus.read_ingested_lines(spark, table).collect()]
    assert sorted(got) == ["f1", "f80", "f90"]


def test_late_edges_arrive_exactly_once_and_other_lines_are_set_aside(spark, tmp_path):
    source, table, quarantine, checkpoint = (str(tmp_path / n) for n in ("in", "table", "bad", "checkpoint"))
    for day in DAYS:
        rows = [(f"f{day}", 1, "a b", moment(day)), (f"f{day}", 2, "alone", moment(day))]
        spark.createDataFrame(rows, edges.EDGE_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        run_available(edges.start_edge_ingest_stream(spark, source, table, quarantine, checkpoint))
    got = [(r.path, r.src, r.dst) for r in edges.read_ingested_edges(spark, table).collect()]
    assert sorted(got) == [("f1", "a", "b"), ("f80", "a", "b"), ("f90", "a", "b")]
    assert sorted(r.path for r in spark.read.parquet(quarantine).collect()) == ["f1", "f80", "f90"]


def test_late_files_lengthen_and_join_crawl_sessions(spark, tmp_path):
    source, table, checkpoint = (str(tmp_path / n) for n in ("in", "table", "checkpoint"))
    day = lambda n: dt.date(2026, 1, 1) + dt.timedelta(days=n)

    def arrive(*crawls):
        rows = [(f"crawl/{day(n)}/part", i, line, moment(n)) for i, (n, line) in enumerate(crawls)]
        rows.append(("no-date/part", 0, "a b", moment(0)))
        spark.createDataFrame(rows, edges.EDGE_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        run_available(edges.start_crawl_sessions_stream(spark, source, table, checkpoint))
        return sorted(((r.src, r.first_date, r.last_date, r.n_edges)
                       for r in edges.read_crawl_sessions(spark, table).collect()))

    assert arrive((10, "a b"), (10, "a b"), (17, "a c"), (10, "z b"), (10, "alone")) == [
        ("a", day(10), day(10), 2), ("a", day(17), day(17), 1), ("z", day(10), day(10), 1)]
    assert arrive((6, "a b"), (13, "a b")) == [  # four days apart stay apart, three do not
        ("a", day(6), day(6), 1), ("a", day(10), day(13), 3), ("a", day(17), day(17), 1), ("z", day(10), day(10), 1)]
    assert arrive((15, "a b"), (8, "a b"), (11, "a b")) == [("a", day(6), day(17), 8), ("z", day(10), day(10), 1)]


def test_a_large_batch_is_not_held_in_memory(spark, tmp_path, monkeypatch):
    source, table, lines = (str(tmp_path / n) for n in ("in", "table", "lines"))

    def persist(*_):
        raise AssertionError("a batch was kept in memory")

    monkeypatch.setattr(type(spark.range(1)), "persist", persist)
    spark.createDataFrame([("f", 1, "a b", moment(1))], edges.EDGE_LINES_SCHEMA).write.parquet(source)
    run_available(edges.start_edge_ingest_stream(spark, source, table, f"{table}-bad", f"{table}-checkpoint"))
    assert edges.read_ingested_edges(spark, table).count() == 1
    spark.createDataFrame([("f", 1, "a b", moment(1))], corpus.LINES_SCHEMA).write.parquet(lines)
    run_available(corpus.start_corpus_ingest_stream(spark, lines, f"{lines}-table", f"{lines}-checkpoint"))
    assert corpus.read_ingested_lines(spark, f"{lines}-table").count() == 1
