from contrail.operators.history import distinct_routes, sort_routes


def test_route_sorting_and_distinct(spark):
    routes = spark.createDataFrame([("A", "B", 5.0), ("B", "A", 5.0), ("A", "C", None), ("A", "B", 5.0)],
                                   "Origin string, Dest string, Distance double")
    assert [tuple(r) for r in sort_routes(distinct_routes(routes)).collect()] == \
        [("A", "C", None), ("A", "B", 5.0), ("B", "A", 5.0)]
    assert [tuple(r)[:2] for r in sort_routes(distinct_routes(routes), descending=True).collect()] == \
        [("A", "B"), ("B", "A"), ("A", "C")]
