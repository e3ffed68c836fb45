"""Product deletions against a loop over the requests, one at a time."""

from __future__ import annotations

from clubops.operators.inventory import delete_products


def test_repeated_requests(spark):
    products = spark.createDataFrame([(1,), (2,)], "product_id long")
    lines = spark.createDataFrame([(10, 1), (11, 7)], "sale_id long, product_id long")
    asked = [1, 1, 2, 2, 7, None, 2, 1]
    rows = [(i, "eliminar-producto", p) for i, p in enumerate(asked)]
    requests = spark.createDataFrame(rows, "seq long, channel string, product_id long")
    left, expected = {1, 2}, []
    for seq, product in enumerate(asked):
        reason = "product_not_found" if product not in left else "has_sales" if product in {1, 7} else None
        if reason is None:
            left.remove(product)
        expected.append((seq, product, reason))
    result = delete_products(products, lines, requests)
    assert sorted(map(tuple, result.outcome.collect())) == expected
    assert {r.product_id for r in result.tables["products"].collect()} == left
