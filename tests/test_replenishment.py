"""Purchase order arithmetic: duplicate recipe lines, half-even grams, zero lines."""

import pytest

from larder.operators import cleaning, replenishment


@pytest.fixture(scope="module")
def recipes(spark):
    raw = spark.createDataFrame(
        [
            (" a_m", "Onion ", "20"),
            ("a_m", "Basil", "5.5"),
            ("a_m", "Salt", None),
            ("b_l", "Onion", "30"),
            ("b_l", "Onion", "10"),
            ("b_l", "Garlic", "5"),
            ("unsold", "Corn", "40"),
            (None, "Onion", "x"),
            ("b_l", None, "7"),
        ],
        "sku string, ingredient string, grams string",
    )
    return cleaning.clean_recipes(raw)


@pytest.fixture(scope="module")
def weekly(spark):
    return spark.createDataFrame([("a_m", 10), ("b_l", 3), ("ghost", 5)], "sku string, predicted_qty_week bigint")


def test_purchase_order(weekly, recipes):
    order = [tuple(r) for r in replenishment.purchase_order(weekly, recipes, 0.10).collect()]
    assert order == [
        (1, "Onion", 320.0, 352.0, 0.352),
        (2, "Basil", 55.0, 61.0, 0.061),
        (3, "Garlic", 15.0, 16.0, 0.016),
        (4, "Salt", 0.0, 0.0, 0.0),
    ]


def test_grams_are_conserved(weekly, recipes):
    usage = replenishment.explode_recipes(weekly, recipes)
    total_usage = sum(r.total_grams for r in usage.collect())
    total_order = sum(r.required_grams for r in replenishment.ingredient_requirements(usage).collect())
    assert total_usage == pytest.approx(total_order)


def test_skus_without_recipe(weekly, recipes):
    assert [r.sku for r in replenishment.skus_without_recipe(weekly, recipes).collect()] == ["ghost"]


def test_ranks_run_one_to_n_without_ties(spark):
    reqs = spark.createDataFrame([("b", 10.0), ("a", 10.0), ("c", 5.0)], "ingredient string, required_grams double")
    ranked = replenishment.rank_ingredients(replenishment.apply_safety_buffer(reqs, 0.1)).collect()
    assert [(r.rank, r.ingredient) for r in ranked] == [(1, "a"), (2, "b"), (3, "c")]
