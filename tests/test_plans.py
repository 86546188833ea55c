"""Physical plans: pushdown, broadcast use, no Python UDFs, no cartesian products."""

from quiver.operators import graph, matrix
from quiver.plans import followers, matrices, triangles


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cap_is_pushed_into_the_scan(spark, sf001):
    text = plan(triangles.induced_subgraph(spark, sf001))
    assert "PushedFilters: [IsNotNull(follower_id), IsNotNull(followed_id), LessThan(follower_id,20000)" in text


def test_follower_count_reads_one_column(spark, sf001):
    text = plan(followers.follower_counts(spark, sf001))
    assert "ReadSchema: struct<followed_id:bigint>" in text
    assert "PythonUDF" not in text and "BatchEvalPython" not in text


def test_broadcast_variant_broadcasts(spark, sf001):
    from quiver.sources import load_edges

    text = plan(graph.closed_paths_broadcast(graph.induced_subgraph(load_edges(spark, sf001), 50_000)))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_grid_product_has_no_cartesian_product(spark, sf001):
    text = plan(matrices.matrix_square_grid(spark, sf001))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    from quiver.sources import load_table
    from quiver.operators import relational

    s = load_table(spark, sf001, "supplier").select("s_suppkey", "s_acctbal")
    c = load_table(spark, sf001, "customer").select("c_custkey", "c_acctbal")
    band = plan(relational.band_join(s, c, "s_acctbal", "c_acctbal", 10))
    assert "CartesianProduct" not in band and "NestedLoop" not in band


def test_no_python_in_hot_paths(spark, sf001):
    for df in (
        triangles.triangle_count_full_graph(spark, sf001),
        matrices.matrix_square_outer(spark, sf001),
        followers.sampled_follower_counts(spark, sf001),
    ):
        text = plan(df)
        assert "Python" not in text
    assert "Python" not in plan(matrix.crop_matrix(spark.range(1).selectExpr("id i", "id j", "id v")))
