"""Cleaning rules on hand-written dirty order lines and recipes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from larder.operators import analytics, cleaning
from tests.rows import raw_recipes, raw_sales

D = dt.date

# Invented till lines covering each cleaning rule.
DIRTY = [
    ("2015-01-01", "11:38:36", "a_m", "Alpha", "Classic", "M", "1", "13.25", "13.25"),
    ("2015-02-30", "12:00:00", "a_m", "Alpha", "Classic", "M", "0", "13.25", "0"),
    ("2015-01-01", "12:00:00", "a_m", "Alpha", "Classic", "M", "0", "13.25", "0"),
    ("2015-01-01", "12:00:00", "a_m", "Alpha", "Classic", "M", "abc", "13.25", "13.25"),
    ("2015-01-01", "12:00:00", "a_m", "Alpha", "Classic", "M", "NaN", "13.25", "13.25"),
    ("2015-01-02", "12:00:00", None, "Big & Hot", "Supreme", "L", "1", "20.00", "20.00"),
    ("2015-01-02", "9:05:00", "a_m", "Alpha", None, None, "1", "13.25", "13.25"),
    ("2015-01-02", "18:00:00", "b_l", "Beta", " Veggie\xa0", "xl", "2", "10.00", "25.00"),
    ("2015-01-03", "18:00:00", "b_l", "Beta", "Veggie", "L", "2", "10.00", None),
    ("2015-01-03", "18:00:00", "b_l", "Beta", "Veggie", "L", "2", "10.00", "20.04"),
    ("2015-01-03", "18:00:00", "b_l", "Beta", "Veggie", " l", " 1 ", None, "9.00"),
    ("2015-01-04 00:00:00", "25:00:00", None, None, "Classic", "S", "1.0", "8.00", "$8.00"),
    ("04-01-2015", "12:00:00", "a_m", "Alpha", "Classic", "M", "1", "13.25", "13.25"),
    ("2015-01-04", "12:00:00", "a_m", "Jalapeño Señor", "Classic", "M", "-1", "13.25", "13.25"),
]


@pytest.fixture(scope="module")
def dirty(spark):
    return raw_sales(spark, DIRTY)


def test_clean_sales_applies_every_rule(dirty):
    rows = {r.line_id: r for r in cleaning.clean_sales(dirty).collect()}
    assert sorted(rows) == [1, 6, 7, 8, 9, 10, 11, 12]
    assert rows[6].sku == "big___hot"
    assert (rows[7].category, rows[7].size) == ("Unknown", "M")
    assert (rows[8].category, rows[8].size, rows[8].total_price) == ("Veggie", "XL", 20.0)
    assert rows[9].total_price is None
    assert rows[10].total_price == 20.04
    assert (rows[11].total_price, rows[11].size, rows[11].quantity) == (9.0, " L", 1.0)
    assert rows[12].sku is None and rows[12].order_date == D(2015, 1, 4) and rows[12].total_price is None


def test_audit_counts_follow_rule_order(spark, dirty):
    recipes = raw_recipes(spark, [("a", "x", "1"), ("a", "y", None), (None, "z", "x")])
    audit = dict(cleaning.cleaning_audit(dirty, recipes).collect())
    assert audit == {
        "bad_dates": 2,
        "bad_quantities": 4,
        "missing_skus": 2,
        "repaired_totals": 1,
        "sales_rows_kept": 8,
        "filled_weights": 2,
        "recipe_rows_kept": 2,
        "recipe_skus": 1,
    }


def test_quarantine_and_clean_lines_account_for_every_row(dirty):
    kept = cleaning.clean_sales(dirty).count()
    reasons = dict(cleaning.validate_raw_sales(dirty).groupBy("reason").count().collect())
    assert reasons == {"bad_date": 2, "bad_quantity": 4}
    assert kept + sum(reasons.values()) == dirty.count()


def test_impute_sku_replaces_each_character(dirty):
    imputed = cleaning.impute_sku(dirty, flag="imputed").filter("line_id = 14").first()
    assert imputed.sku == "a_m" and not imputed.imputed
    row = cleaning.impute_sku(dirty.filter("line_id = 14").withColumn("sku", F.lit(None).cast("string")), flag="f").first()
    assert row.sku == "jalape_o_se_or" and row.f


def test_daily_revenue_and_demand(dirty):
    sales = cleaning.clean_sales(dirty)
    revenue = dict(analytics.daily_revenue(sales).collect())
    assert revenue == {D(2015, 1, 1): 13.25, D(2015, 1, 2): 53.25, D(2015, 1, 3): 29.04, D(2015, 1, 4): 0.0}
    daily = {(r.sku, r.ds): r.y for r in analytics.daily_sku_demand(sales).collect()}
    assert daily == {
        ("a_m", D(2015, 1, 1)): 1.0,
        ("big___hot", D(2015, 1, 2)): 1.0,
        ("a_m", D(2015, 1, 2)): 1.0,
        ("b_l", D(2015, 1, 2)): 2.0,
        ("b_l", D(2015, 1, 3)): 5.0,
    }


def test_weekday_hour_pivot_skips_bad_times(dirty):
    cells = {(r.weekday, r.hour): r.units for r in analytics.weekday_hour_pivot(cleaning.clean_sales(dirty)).collect()}
    assert {h for _, h in cells} == {9, 11, 12, 18}
    assert cells[(4, 9)] == 1.0  # 2 January 2015 was a Friday
    assert cells[(3, 11)] == 1.0 and cells[(3, 18)] == 0.0
    assert cells[(6, 12)] is None  # Sunday's only line has an unreadable time


def test_recipe_cleaning_strips_headers_and_keys(spark):
    raw = spark.createDataFrame(
        [(" a_m", "Onion ", "20"), ("a_m\t", "Basil", " 5.5 "), ("a_m", "Salt", None), (None, "Onion", "x"), ("b", None, "7")],
        "a string, b string, c string",
    ).toDF(" sku", "ingredient ", " grams ")
    rows = cleaning.clean_recipes(raw).collect()
    assert [tuple(r) for r in rows] == [("a_m", "Onion", 20.0), ("a_m", "Basil", 5.5), ("a_m", "Salt", 0.0)]


def test_empty_input_gives_empty_typed_output(spark):
    empty = raw_sales(spark, [])
    out = cleaning.clean_sales(empty)
    assert out.count() == 0
    assert dict(out.dtypes)["quantity"] == "double"


def test_line_summary_gives_the_same_daily_series_and_audit(spark, dirty):
    summary = cleaning.sales_line_summary(dirty)
    from_summary = analytics.daily_sku_demand_from_summary(summary)
    direct = analytics.daily_sku_demand(cleaning.clean_sales(dirty))
    assert sorted(map(tuple, from_summary.collect())) == sorted(map(tuple, direct.collect()))
    recipes = raw_recipes(spark, [("a_m", "Onion", "20"), (None, "Salt", "1")])
    stored = sorted(map(tuple, cleaning.cleaning_audit(dirty, recipes, summary=summary).collect()))
    scanned = sorted(map(tuple, cleaning.cleaning_audit(dirty, recipes).collect()))
    assert stored == scanned
    assert dict(stored)["sales_rows_kept"] == cleaning.clean_sales(dirty).count()


def test_observed_counts_equal_the_audit(spark, dirty):
    from pyspark.sql import Observation

    audit = Observation("audit")
    kept = cleaning.kept_lines(cleaning.observed_sales(dirty, audit)).count()
    observed = dict(cleaning.observed_counts(spark, audit).collect())
    expected = dict(cleaning.sales_cleaning_audit(dirty).collect())
    assert observed == expected and observed["sales_rows_kept"] == kept

    dates = Observation("dates")
    parsed = cleaning.parse_order_dates(dirty, observation=dates).count()
    assert dates.get == {"bad_dates": dirty.count() - parsed}

    quantities = Observation("quantities")
    numeric = cleaning.coerce_numeric(dirty, ("quantity",))
    valid = cleaning.filter_valid_quantity(numeric, observation=quantities).count()
    assert quantities.get == {"bad_quantities": dirty.count() - valid}


def test_number_parsing_matches_a_plain_python_rule(spark):
    import random
    import re

    from larder.functions import parse_number

    plain_decimal = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")

    def expected(text):
        if text is None:
            return None
        stripped = text.strip()
        return float(stripped) if plain_decimal.fullmatch(stripped) else None

    rng = random.Random(7)
    pad = [" ", "\t", "\n", "\xa0", "\u2003", "\u3000", ""]
    junk = "0123456789.+-eE $,xNaIfn\xa0\u2003"
    cells = [None, "", "NaN", "Infinity", "-inf", "1d", "0x10", "1e5", "+.5", "5.", "٣"]
    for _ in range(1500):
        cells.append("".join(rng.choice(junk) for _ in range(rng.randint(0, 8))))
    for _ in range(1500):
        number = f"{rng.choice(['', '+', '-'])}{rng.randint(0, 99999)}"
        if rng.random() < 0.5:
            number += "." + str(rng.randint(0, 999))
        if rng.random() < 0.3:
            number += rng.choice("eE") + rng.choice(["", "+", "-"]) + str(rng.randint(0, 30))
        cells.append(rng.choice(pad) + number + rng.choice(pad))
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, cell string")
    got = {r.i: r.n for r in df.select("i", parse_number("cell").alias("n")).collect()}
    mismatches = [(c, got[i], expected(c)) for i, c in enumerate(cells) if got[i] != expected(c)]
    assert not mismatches, mismatches[:10]


def test_date_parsing_matches_a_plain_python_rule(spark):
    import random
    import re

    from larder.functions import parse_iso_date

    iso = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?")

    def expected(text):
        if text is None or not iso.fullmatch(text):
            return None
        try:
            return dt.date.fromisoformat(text[:10])
        except ValueError:
            return None

    rng = random.Random(11)
    cells = [None, "", "2024-02-29", "2023-02-29", "2024-02-30", "04-01-2015", "2015/01/04", " 2015-01-04", "2015-1-4"]
    for _ in range(2000):
        text = f"{rng.randint(1900, 2100):04d}-{rng.randint(0, 13):02d}-{rng.randint(0, 32):02d}"
        if rng.random() < 0.3:
            text += f" {rng.randint(0, 23):02d}:{rng.randint(0, 59):02d}:{rng.randint(0, 59):02d}"
        if rng.random() < 0.1:
            text = rng.choice([" ", "x", "T"]) + text if rng.random() < 0.5 else text + rng.choice([" ", "Z", "T"])
        cells.append(text)
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, cell string")
    got = {r.i: r.d for r in df.select("i", parse_iso_date("cell").alias("d")).collect()}
    mismatches = [(c, got[i], expected(c)) for i, c in enumerate(cells) if got[i] != expected(c)]
    assert not mismatches, mismatches[:10]


def test_strip_removes_exactly_what_python_strip_removes(spark):
    import random

    from larder.functions import strip_whitespace

    every_space = [chr(c) for c in range(0x110000) if chr(c).isspace()]
    # Zero-width space, byte-order mark and soft hyphen are not whitespace and must stay.
    others = ["a", "Z", "\u00e9", "0", "_", "\u200b", "\ufeff", "-", "\u00ad"]
    rng = random.Random(3)
    cells = [None, "", *every_space]
    for _ in range(2000):
        cells.append("".join(rng.choice(every_space + others) for _ in range(rng.randint(0, 6))))
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, cell string")
    got = {r.i: r.s for r in df.select("i", strip_whitespace("cell").alias("s")).collect()}
    mismatches = [(c, got[i]) for i, c in enumerate(cells) if got[i] != (None if c is None else c.strip())]
    assert not mismatches, mismatches[:10]
