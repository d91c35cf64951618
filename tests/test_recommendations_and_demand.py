"""Recommendations and the demand forecast against plain loops over made-up sales."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest

from tillwise.plans import demand

FACT = "CustomerID bigint, ProductID bigint, OrderDate date"


def made_up_purchases():
    rnd = random.Random(7)
    rows = [(c, int(rnd.paretovariate(0.8)) % 40, dt.date(2022 + rnd.randrange(3), 5, 1))
            for c in range(50) for _ in range(rnd.randint(1, 12))]
    rows += [(None, 3, dt.date(2024, 1, 1)), (90, 77, None), (90, 77, None)]  # no customer; a product nobody else has
    return rows + [(91, p, dt.date(2024, 1, 1)) for p in range(36)]          # a customer with nearly everything


def shop(spark, sales):
    """Tables with one order per (product, day, units, status); all made up."""
    headers = [(i, dt.datetime.combine(day, dt.time(12)), 1, status, dt.datetime.combine(day, dt.time(13)))
               for i, (_, day, _, status) in enumerate(sales)]
    items = [(i, i, p, float(units), 1.0, 1.0) for i, (p, _, units, _) in enumerate(sales)]
    return (spark.createDataFrame(headers, "order_id bigint, order_ts timestamp_ntz, customer_id bigint, "
                                           "order_status string, loaded_at timestamp_ntz"),
            spark.createDataFrame(items, "order_item_id bigint, order_id bigint, product_id bigint, quantity double, "
                                         "subtotal double, product_price double"),
            spark.createDataFrame([(p, 1, "x", 1.0, None) for p in range(50)],
                                  "product_id bigint, category_id bigint, description string, price double, "
                                  "image_url string"),
            spark.createDataFrame([(1, 1, "All")], "category_id bigint, department_id bigint, category_name string"))


def test_demand_forecast_equals_a_plain_loop_over_all_weeks(spark):
    rnd, start, span, ahead = random.Random(11), dt.date(2024, 1, 1), 70, 4
    units = {p: [rnd.randint(1, 9) if rnd.random() < 0.03 * (p + 1) else 0 for _ in range(span)] for p in range(20)}
    units[0] = [0] * (span - 2) + [5, 5]  # sold in the test period only
    units[1][-1] = 3                      # the last week has a sale, on its Sunday
    sales = [(p, start + dt.timedelta(weeks=w, days=6), n, "COMPLETE") for p, row in units.items()
             for w, n in enumerate(row) if n]
    sales += [(2, start + dt.timedelta(weeks=30), 500, " canceled"), (2, start + dt.timedelta(weeks=30), -4, "COMPLETE")]
    begun = min(w for row in units.values() for w, n in enumerate(row) if n)

    def level(row, cut, fading):
        sold = [w for w, n in enumerate(row) if n]
        if not sold or sold[0] >= cut:
            return 0.0
        age = max(cut - sold[0], min(52, cut - begun))
        return (sum(n * (1 - fading) ** (cut - 1 - w) for w, n in enumerate(row[:cut]))
                / sum((1 - fading) ** i for i in range(age)))

    def error(row, cut, guess):
        return math.sqrt(sum((n - guess) ** 2 for n in row[cut:cut + ahead]) / ahead)

    got = defaultdict(list)
    for r in demand.product_demand_forecast(*shop(spark, sales), weeks=ahead).collect():
        got[r.ProductID].append(r)
    assert set(got) == {p for p, row in units.items() if any(row)}
    for p, rows in got.items():
        row = units[p]
        fading = min(demand.FADING, key=lambda f: (round(error(row, span - 2 * ahead, level(row, span - 2 * ahead, f)), 9),
                                                   demand.FADING.index(f)))
        assert sorted(r.week_start for r in rows) == [start + dt.timedelta(weeks=span + i) for i in range(ahead)]
        for r in rows:
            assert r.forecast_units == pytest.approx(level(row, span, fading))
            if p == 0:
                assert r.model_error is None and r.high_units is None
            else:
                assert r.model_error == pytest.approx(error(row, span - ahead, level(row, span - ahead, fading)), abs=1e-6)
                assert r.last_week_error == pytest.approx(error(row, span - ahead, row[span - ahead - 1]), abs=1e-6)


def test_demand_follows_the_season(spark):
    # Made-up shop: each week of December sells four times as much as other weeks.
    days = [dt.date(2022, 1, 3) + dt.timedelta(weeks=w) for w in range(149)]
    sales = [(1, d, 40 if d.month == 12 else 10, "COMPLETE") for d in days] + [(1, days[-1] + dt.timedelta(days=6), 1, None)]
    rows = demand.product_demand_forecast(*shop(spark, sales), weeks=8).collect()
    by_month = defaultdict(list)
    for r in rows:
        by_month[r.week_start.month].append(r.forecast_units)
    assert min(by_month[12]) > 2.5 * max(by_month[11])


def test_demand_beats_repeating_the_last_week(spark, medium_dir):
    from tillwise import jobs
    rows = {r.ProductID: r for r in jobs.product_demand_forecast(spark, medium_dir).collect() if r.model_error is not None}
    assert sum(r.model_error ** 2 for r in rows.values()) < 0.8 * sum(r.last_week_error ** 2 for r in rows.values())
