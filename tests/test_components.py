from quiver.operators.components import connected_components


def test_components_name_their_smallest_node(spark):
    chain = [(i, i + 1) for i in range(10, 40)]
    links = spark.createDataFrame([*chain, (3, 2), (2, 3), (5, 5), (7, None), (-4, 100), (100, 90)], "src long, dst long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 10 for i in range(10, 41)} | {2: 2, 3: 2, 5: 5, -4: -4, 100: -4, 90: -4}


def test_no_links_have_no_components(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0
