"""Windows, week endings, histogram bins and top-k ties."""

import datetime as dt

from larder.operators import analytics, cleaning

D = dt.date


def test_moving_average_counts_rows_not_days(spark):
    days = [D(2015, 1, 1) + dt.timedelta(days=3 * i) for i in range(8)]
    df = spark.createDataFrame([(d, float(i + 1)) for i, d in enumerate(days)], "order_date date, revenue double")
    out = [r.moving_avg_7 for r in analytics.revenue_moving_average(df).orderBy("order_date").collect()]
    assert out == [None] * 6 + [4.0, 5.0]


def test_weekly_actuals_fill_empty_weeks(spark):
    df = spark.createDataFrame(
        [("a", D(2015, 1, 4), 1.0), ("a", D(2015, 1, 5), 2.0), ("a", D(2015, 1, 19), 4.0)], "sku string, ds date, y double"
    )
    weeks = [(r.week_end, r.units) for r in analytics.weekly_sku_actuals(df).orderBy("week_end").collect()]
    assert weeks == [(D(2015, 1, 4), 1.0), (D(2015, 1, 11), 2.0), (D(2015, 1, 18), 0.0), (D(2015, 1, 25), 4.0)]


def _sales_with_prices(spark, prices):
    return spark.createDataFrame([("M", p) for p in prices], "size string, unit_price double")


def test_histogram_constant_price(spark):
    hist = analytics.price_histogram_by_size(_sales_with_prices(spark, [5.0, 5.0, 5.0])).collect()
    assert len(hist) == 30
    assert {r.bin: r.line_count for r in hist if r.line_count} == {15: 3}
    assert hist[0].bin_start == 4.5 or min(r.bin_start for r in hist) == 4.5


def test_histogram_edges_closed_left_last_closed_both(spark):
    hist = analytics.price_histogram_by_size(_sales_with_prices(spark, [0.0, 10.0, 10.0 / 3])).collect()
    counts = {r.bin: r.line_count for r in hist if r.line_count}
    assert counts == {0: 1, 10: 1, 29: 1}


def test_histogram_matches_numpy(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    prices = [float(p) for p in np.round(rng.uniform(7.0, 25.0, size=500), 2)]
    hist = analytics.price_histogram_by_size(_sales_with_prices(spark, prices)).orderBy("bin").collect()
    expected, _ = np.histogram(prices, bins=30)
    assert [r.line_count for r in hist] == list(expected)


def test_top_skus_break_ties_by_key(spark):
    df = spark.createDataFrame([("c", D(2015, 1, 1), 1.0), ("b", D(2015, 1, 1), 1.0), ("a", D(2015, 1, 1), 1.0)], "sku string, ds date, y double")
    assert [(r.rank, r.sku) for r in analytics.top_skus(df, 2).collect()] == [(1, "a"), (2, "b")]


def test_units_by_weekday_has_seven_rows(spark):
    df = spark.createDataFrame([(D(2015, 1, 2), 3.0)], "order_date date, quantity double")
    rows = analytics.units_by_weekday(df).orderBy("weekday").collect()
    assert [r.day_name for r in rows][:2] == ["Monday", "Tuesday"]
    assert [r.units for r in rows] == [None, None, None, None, 3.0, None, None]
    assert [r.is_weekend for r in rows] == [False] * 4 + [True] * 3


def test_deduplicated_daily_demand_counts_each_line_once(spark):
    from larder.sources.tables import RAW_ORDER_LINES_SCHEMA
    from tests.rows import LOADED

    def line(line_id, sku, qty, date="2015-01-01", name="Alpha"):
        return (line_id, line_id, sku, qty, date, "12:00:00", "10.00", None, "M", "Classic", None, name, LOADED)

    # Invented lines: id 1 received three times, id 4 has neither SKU nor name.
    raw = spark.createDataFrame(
        [
            line(1, "a_m", "2"),
            line(1, "a_m", "2"),
            line(1, "a_m", "2"),
            line(2, "a_m", "0.5"),
            line(3, "b_l", "1", date="2015-01-02"),
            line(4, None, "5", name=None),
            line(5, "a_m", "x"),
        ],
        RAW_ORDER_LINES_SCHEMA,
    )
    sales = cleaning.clean_sales(raw)
    got = sorted(map(tuple, analytics.deduplicated_daily_demand(sales).collect()))
    assert got == [
        ("a_m", dt.date(2015, 1, 1), 2.5, 6.5, 2),
        ("b_l", dt.date(2015, 1, 2), 1.0, 1.0, 0),
    ]
    with_repeats = {(r.sku, r.ds): r.y for r in analytics.daily_sku_demand(sales).collect()}
    assert {(r[0], r[1]): r[3] for r in got} == with_repeats
