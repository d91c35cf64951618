"""Reports whose rows come in a promised order."""

import pytest

from tillwise import jobs


@pytest.mark.parametrize("report, key", [
    (jobs.loyal_customers, lambda r: (-r.TotalOrders, r.CustomerID is None, r.CustomerID or 0)),
    (jobs.least_sold_products, lambda r: (r.TotalRevenue is not None, r.TotalRevenue or 0, r.ProductID)),
    (jobs.pair_quantity_correlation, lambda r: (-r.correlation, r.Product1_ID, r.Product2_ID)),
], ids=["loyal_customers", "least_sold_products", "pair_quantity_correlation"])
def test_rows_are_in_order(spark, small_dir, report, key):
    rows = report(spark, small_dir).collect()
    assert len(rows) > 1 and rows == sorted(rows, key=key)
