"""Stock cover, stock-aware orders and recipe gaps against values worked out by hand."""

import datetime as dt

from larder.operators import replenishment

MONDAY, TUESDAY = dt.date(2024, 12, 30), dt.date(2024, 12, 31)


def _counts(spark):
    rows = [
        (1, 1, "Basil", 500, MONDAY),
        (2, 1, "Basil", 700, TUESDAY),
        (3, 1, "Basil", 600, TUESDAY),  # corrects the count before it
        (4, 1, "Basil", None, TUESDAY),  # not weighed
        (5, 2, "Basil", 100, MONDAY),
        (6, 1, "Feta", None, MONDAY),
        (7, 1, "Olive Oil", 50, MONDAY),
    ]
    return spark.createDataFrame(rows, "count_id long, store_id long, ingredient string, on_hand_grams long, as_of date")


def test_recipe_gaps(spark):
    sales = spark.createDataFrame(
        [
            ("a", 2.0, "Basil, Feta , Feta,,"),
            ("a", 1.0, "Basil, Egg, no onions please"),
            ("a", 1.0, "Feta, Egg"),
            ("a", 9.0, None),
            ("b", 1.0, "Basil"),
            ("c", 1.0, " , "),
            (None, 1.0, "Basil"),
        ],
        "sku string, quantity double, ingredient_list string",
    )
    recipes = spark.createDataFrame(
        [("a", "Basil", 0.0), ("a", "Basil", 5.0), ("a", "Egg", 0.0)], "sku string, ingredient string, grams double"
    )
    got = replenishment.recipe_gap_report(replenishment.printed_ingredients(sales), recipes).collect()
    assert sorted(map(tuple, got)) == [
        ("a", "Egg", 2, 2.0, "no_weight"),
        ("a", "Feta", 2, 3.0, "no_ingredient"),
        ("b", "Basil", 1, 1.0, "no_recipe"),
    ]
