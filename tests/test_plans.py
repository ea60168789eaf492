"""Physical-plan properties: pushdown, no Python in the hot path, no matrix shuffle, cut lineage."""

from tessera.operators import graph as G
from tessera.plans import graph, matrix, text


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_plan(spark, sf001):
    plan = plan_of(text.word_count_job(spark, sf001))
    assert "EvalPython" not in plan
    assert "partial_count" in plan
    assert "ReadSchema: struct<line:string>" in plan


def test_small_vector_product_does_not_shuffle_rows(spark, sf001):
    plan = plan_of(matrix.matvec_small_vector_job(spark, sf001))
    assert "BroadcastNestedLoopJoin" in plan
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert all("vals" not in line for line in exchanges)
    assert "EvalPython" not in plan


def test_matrix_scan_pushes_matrix_filter(spark, sf001):
    plan = plan_of(matrix.matrix_transpose(spark, sf001))
    assert "PushedFilters: [EqualTo(matrix,b)" in plan


def test_pagerank_plan_is_bounded(spark, sf001):
    ranks = graph.pagerank_job(spark, sf001)
    plan = plan_of(ranks)
    assert "Exchange" not in plan and len(plan.splitlines()) < 10


def test_row_index_has_no_single_partition_window_over_rows(spark, sf001):
    idx = G.node_index(graph.edges(spark, sf001))
    plan = plan_of(idx)
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]
