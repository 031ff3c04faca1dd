"""Lines with a missing or padded SKU find the one their product carries elsewhere."""

from larder.operators import lost_skus


def test_lost_lines_count_under_their_real_sku(spark):
    # Made-up till lines: SKU, product, size and quantity.
    rows = [
        ("ham_m", "Ham", "M", "1"),
        ("ham_m", "Ham", "M", "1"),
        ("ham_old", "Ham", "M", "1"),
        ("ham_l", "Ham", "L", "1"),
        (None, "Ham", "m", "4"),
        ("  ", "Ham", "L", "5"),
        ("", "Ham", "XL", "6"),
        ("\tHam_M ", "Ham", "M", "7"),
        (None, None, "M", "8"),
        (None, "Ham", "M", "0"),
    ]
    raw = spark.createDataFrame(
        [(i, sku, name, size, n, "2024-01-01", "1", "1", None) for i, (sku, name, size, n) in enumerate(rows)],
        "line_id long, sku string, product_name string, size string, quantity string, order_date string, "
        "unit_price string, total_price string, category string",
    )
    lines = lost_skus.lines_with_till_sku(raw)
    units = lost_skus.product_day_units(lines)
    usual = lost_skus.product_skus(units)
    found = {row["line_id"]: row["found_sku"] for row in lost_skus.with_found_sku(lines, usual).collect()}
    assert found == {4: "ham_m", 5: "ham_l", 6: None, 7: "Ham_M", 8: None}
    demand = {row["sku"]: row["y"] for row in lost_skus.recovered_daily_demand(units, usual).collect()}
    assert demand == {"ham_m": 6.0, "ham_old": 1.0, "ham_l": 6.0, "": 6.0, "Ham_M": 7.0}
