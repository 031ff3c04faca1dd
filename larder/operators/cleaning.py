"""Cleaning of raw till order lines and raw recipe lines.

Each step is a ``DataFrame -> DataFrame`` function and can run alone; the
composite cleaners apply them in order. All work is a per-row projection or
filter, so a whole cleaning pass is one scan stage with no shuffle.

Rules, in order, for order lines:

1. the order date must be text in an accepted format (ISO only, unless the
   caller lists others) naming a real day; other rows are dropped;
2. quantity and both prices are read as numbers, unreadable cells become null;
3. rows whose quantity is null, zero or negative are dropped;
4. a missing SKU is derived from the product name (a new key, never a lookup);
5. a missing category becomes 'Unknown', then surrounding whitespace is removed;
6. size is upper-cased and a missing size becomes 'M' (not trimmed);
7. a line total more than the tolerance away from quantity x unit price is
   replaced by that product, rounded half to even to cents.

Repeated lines are kept: re-sent lines are reported by ``repeated_line_audit``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from larder.functions import (
    ISO_DATE,
    first_date,
    name_to_key,
    parse_iso_date,
    parse_number,
    round_half_even,
    strip_whitespace,
)
from larder.sources.tables import CLEAN_SALES_SCHEMA

CLEAN_SALES_COLUMNS = [f.name for f in CLEAN_SALES_SCHEMA.fields]
NUMERIC_SALES_COLUMNS = ("quantity", "unit_price", "total_price")


# ---------------------------------------------------------------------------
# Order lines, one rule at a time
# ---------------------------------------------------------------------------


def parse_order_dates(
    sales: DataFrame, keep_raw: str | None = None, observation: Observation | str | None = None
) -> DataFrame:
    """Replace order_date text by its day and drop rows whose date cannot be read.

    With ``keep_raw``, the original text is kept in a column of that name.
    With ``observation``, the number of dropped rows is reported as the
    ``bad_dates`` metric of whatever action computes the result, in the same
    scan.
    """
    if keep_raw:
        sales = sales.withColumn(keep_raw, F.col("order_date"))
    parsed = sales.withColumn("order_date", parse_iso_date("order_date"))
    if observation is not None:
        parsed = parsed.observe(observation, F.count_if(F.col("order_date").isNull()).alias("bad_dates"))
    return parsed.filter(F.col("order_date").isNotNull())


def coerce_numeric(df: DataFrame, columns: tuple[str, ...] = NUMERIC_SALES_COLUMNS) -> DataFrame:
    """Read the given text columns as doubles; unreadable cells become null, never NaN."""
    return df.withColumns({c: parse_number(c) for c in columns})


def filter_valid_quantity(sales: DataFrame, observation: Observation | str | None = None) -> DataFrame:
    """Keep rows with a positive quantity; fractions stay. Expects a numeric quantity.

    With ``observation``, the number of dropped rows is reported as the
    ``bad_quantities`` metric of whatever action computes the result.
    """
    if observation is not None:
        dropped = F.count_if(~F.coalesce(F.col("quantity") > 0, F.lit(False)))
        sales = sales.observe(observation, dropped.alias("bad_quantities"))
    return sales.filter(F.col("quantity") > 0)


def imputed_sku(sku: Column, product_name: Column) -> Column:
    """The SKU, or when it is missing a key derived from the product name."""
    return F.coalesce(sku, name_to_key(product_name))


def impute_sku(sales: DataFrame, flag: str | None = None) -> DataFrame:
    """Fill missing SKUs from the product name; the derived key carries no size.

    With ``flag``, a boolean column of that name is true where a key was derived.
    """
    if flag:
        sales = sales.withColumn(flag, F.col("sku").isNull() & F.col("product_name").isNotNull())
    return sales.withColumn("sku", imputed_sku(F.col("sku"), F.col("product_name")))


def normalized_category(category: Column) -> Column:
    return strip_whitespace(F.coalesce(category, F.lit("Unknown")))


def normalize_category(sales: DataFrame) -> DataFrame:
    """Missing categories become 'Unknown'; surrounding Unicode whitespace is removed. Case is kept."""
    return sales.withColumn("category", normalized_category(F.col("category")))


def normalized_size(size: Column) -> Column:
    return F.coalesce(F.upper(size), F.lit("M"))


def normalize_size(sales: DataFrame) -> DataFrame:
    """Upper-case sizes and default missing ones to 'M'; padding is kept."""
    return sales.withColumn("size", normalized_size(F.col("size")))


def total_needs_repair(quantity: Column, unit_price: Column, total: Column, tolerance: float) -> Column:
    """True where the rounded total is more than ``tolerance`` away from quantity x price.

    Null when any input is null, so such rows are never repaired.
    """
    expected = round_half_even(quantity * unit_price, 2)
    return F.abs(round_half_even(total, 2) - expected) > F.lit(tolerance)


def repair_total_price(sales: DataFrame, tolerance: float = 0.05, flag: str | None = None) -> DataFrame:
    """Replace line totals that disagree with quantity x unit price by more than the tolerance.

    Expects numeric quantity and prices. A total one cent off stays.
    """
    q, p, t = F.col("quantity"), F.col("unit_price"), F.col("total_price")
    repair = F.coalesce(total_needs_repair(q, p, t, tolerance), F.lit(False))
    if flag:
        sales = sales.withColumn(flag, repair)
    return sales.withColumn("total_price", F.when(repair, round_half_even(q * p, 2)).otherwise(t))


# ---------------------------------------------------------------------------
# Order lines, all rules in one projection
# ---------------------------------------------------------------------------


def annotate_sales(
    raw: DataFrame, tolerance: float = 0.05, date_formats: Sequence[str] = (ISO_DATE,)
) -> DataFrame:
    """Every raw row with its cleaned values and the outcome of each rule.

    Adds ``date_format`` (the number of the format that fitted), ``date_ok``, ``quantity_ok``, ``kept``, ``sku_missing`` and
    ``repaired``, plus ``raw_order_date`` and ``raw_quantity``. The clean table,
    the audit and the quarantine all derive from this one projection, so they
    always agree.
    """
    q = parse_number("quantity")
    p = parse_number("unit_price")
    t = parse_number("total_price")
    d, date_format = first_date("order_date", date_formats)
    repair = F.coalesce(total_needs_repair(q, p, t, tolerance), F.lit(False))
    return raw.select(
        *[c for c in raw.columns if c not in {"order_date", "quantity", "unit_price", "total_price", "sku", "category", "size"}],
        F.col("order_date").alias("raw_order_date"),
        F.col("quantity").alias("raw_quantity"),
        d.alias("order_date"),
        date_format.alias("date_format"),
        imputed_sku(F.col("sku"), F.col("product_name")).alias("sku"),
        normalized_category(F.col("category")).alias("category"),
        normalized_size(F.col("size")).alias("size"),
        q.alias("quantity"),
        p.alias("unit_price"),
        F.when(repair, round_half_even(q * p, 2)).otherwise(t).alias("total_price"),
        d.isNotNull().alias("date_ok"),
        F.coalesce(q > 0, F.lit(False)).alias("quantity_ok"),
        F.col("sku").isNull().alias("sku_missing"),
        repair.alias("repaired"),
    ).withColumn("kept", F.col("date_ok") & F.col("quantity_ok"))


def clean_sales(
    raw: DataFrame, tolerance: float = 0.05, date_formats: Sequence[str] = (ISO_DATE,)
) -> DataFrame:
    """Raw order lines to typed clean lines; one row per surviving raw row, repeats kept."""
    return kept_lines(annotate_sales(raw, tolerance, date_formats))


def kept_lines(annotated: DataFrame) -> DataFrame:
    """The clean lines among ``annotate_sales`` rows."""
    return annotated.filter("kept").select(*[c for c in CLEAN_SALES_COLUMNS if c in annotated.columns])


def validate_raw_sales(raw: DataFrame) -> DataFrame:
    """The raw lines cleaning drops, each with the first rule it fails."""
    return rejected_lines(annotate_sales(raw))


def rejected_lines(annotated: DataFrame) -> DataFrame:
    """The dropped lines among ``annotate_sales`` rows, each with the first rule it fails.

    ``reason`` is 'bad_date' when the date fails (whatever the quantity), else
    'bad_quantity'. With ``clean_sales`` every raw row is accounted for once.
    """
    return annotated.filter(~F.col("kept")).select(
        "line_id",
        F.col("raw_order_date").alias("order_date"),
        F.col("raw_quantity").alias("quantity"),
        F.when(~F.col("date_ok"), F.lit("bad_date")).otherwise(F.lit("bad_quantity")).alias("reason"),
    )


def repeated_line_audit(raw: DataFrame) -> DataFrame:
    """Line ids received more than once, with how many copies and when they arrived.

    A partial aggregate per task collapses copies before the shuffle, so a
    heavily repeated id costs one row per task, not one per copy.
    """
    return (
        raw.groupBy("line_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .filter(F.col("copies") > 1)
    )


# ---------------------------------------------------------------------------
# Recipe lines
# ---------------------------------------------------------------------------


def strip_column_names(df: DataFrame) -> DataFrame:
    """Remove surrounding whitespace from every column name; values are untouched."""
    return df.toDF(*[c.strip() for c in df.columns])


def fill_recipe_grams(recipes: DataFrame, flag: str | None = None) -> DataFrame:
    """Read grams as a number; unreadable or missing weights become 0. Negatives stay."""
    grams = parse_number("grams")
    if flag:
        recipes = recipes.withColumn(flag, grams.isNull())
    return recipes.withColumn("grams", F.coalesce(grams, F.lit(0.0)))


def clean_recipe_keys(recipes: DataFrame) -> DataFrame:
    """Drop lines without SKU or ingredient and strip surrounding whitespace from both."""
    return recipes.dropna(subset=["sku", "ingredient"]).withColumns(
        {"sku": strip_whitespace("sku"), "ingredient": strip_whitespace("ingredient")}
    )


def clean_recipes(raw: DataFrame) -> DataFrame:
    """Raw recipe lines to (sku, ingredient, grams); every surviving line stays, repeats included."""
    cleaned = clean_recipe_keys(fill_recipe_grams(strip_column_names(raw)))
    return cleaned.select("sku", "ingredient", "grams")


# ---------------------------------------------------------------------------
# Audits
# ---------------------------------------------------------------------------

AUDIT_METRICS = [
    "bad_dates",
    "bad_quantities",
    "missing_skus",
    "repaired_totals",
    "sales_rows_kept",
    "filled_weights",
    "recipe_rows_kept",
    "recipe_skus",
]


def sales_line_summary(
    raw_sales: DataFrame, tolerance: float = 0.05, date_formats: Sequence[str] = (ISO_DATE,)
) -> DataFrame:
    """Raw order lines pre-aggregated to one row per kept (SKU, day) and per drop outcome.

    Columns: ``sku`` and ``order_date`` (null on dropped rows), ``date_ok``,
    ``kept``, then ``lines``, ``units`` (kept quantity), ``missing_skus`` and
    ``repaired_totals``. Both the daily demand series and the sales counts of
    the audit derive from it, so a run reads the raw lines once. Its size
    follows SKUs x days, not the line volume, and the partial aggregate
    collapses a hot SKU to one row per task before the shuffle.
    """
    a = annotate_sales(raw_sales, tolerance, date_formats)
    kept = F.col("kept")
    return a.groupBy(
        F.when(kept, F.col("sku")).alias("sku"),
        F.when(kept, F.col("order_date")).alias("order_date"),
        "date_ok",
        "kept",
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(kept, F.col("quantity"))).alias("units"),
        F.count_if(kept & F.col("sku_missing")).alias("missing_skus"),
        F.count_if(kept & F.col("repaired")).alias("repaired_totals"),
    )


def sales_audit_counts(summary: DataFrame) -> DataFrame:
    """The sales counts of the audit, as one row, from ``sales_line_summary``."""
    lines = F.col("lines")
    return summary.agg(
        F.sum(F.when(~F.col("date_ok"), lines).otherwise(0)).alias("bad_dates"),
        F.sum(F.when(F.col("date_ok") & ~F.col("kept"), lines).otherwise(0)).alias("bad_quantities"),
        F.sum("missing_skus").alias("missing_skus"),
        F.sum("repaired_totals").alias("repaired_totals"),
        F.sum(F.when(F.col("kept"), lines).otherwise(0)).alias("sales_rows_kept"),
    ).na.fill(0)


def recipe_audit_counts(raw_recipes: DataFrame) -> DataFrame:
    """The recipe counts of the audit, as one row: filled weights, lines kept, distinct SKUs."""
    r = strip_column_names(raw_recipes)
    grams = parse_number("grams")
    keys_ok = F.col("sku").isNotNull() & F.col("ingredient").isNotNull()
    return r.agg(
        F.count_if(grams.isNull()).alias("filled_weights"),
        F.count_if(keys_ok).alias("recipe_rows_kept"),
        F.count_distinct(F.when(keys_ok, strip_whitespace("sku"))).alias("recipe_skus"),
    )


def cleaning_audit(
    raw_sales: DataFrame,
    raw_recipes: DataFrame,
    tolerance: float = 0.05,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Counts of what cleaning dropped, filled and repaired, one row per metric.

    Each count only covers rows that survived the earlier rules, exactly as
    the cleaners apply them. Pass a stored ``sales_line_summary`` to count
    from it instead of scanning the raw lines again.
    """
    sales = sales_cleaning_audit(raw_sales, tolerance, summary)
    return sales.unionByName(_metrics_as_rows(recipe_audit_counts(raw_recipes)))


def sales_cleaning_audit(raw_sales: DataFrame, tolerance: float = 0.05, summary: DataFrame | None = None) -> DataFrame:
    """The five order-line metrics of ``cleaning_audit`` as (metric, value) rows.

    Without a stored summary the counts are one global aggregate over the
    annotated lines (one row per task is shuffled).
    """
    if summary is not None:
        return _metrics_as_rows(sales_audit_counts(summary))
    counts = annotate_sales(raw_sales, tolerance).agg(*sales_audit_metrics())
    return _metrics_as_rows(counts)


def audit_totals(counts: DataFrame) -> DataFrame:
    """``sales_audit_metrics`` of several inputs, one row each, added up as (metric, value) rows."""
    names = [name for name in AUDIT_METRICS if name in counts.columns]
    return _metrics_as_rows(counts.agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names]))


def sales_audit_metrics() -> list[Column]:
    """The order-line audit counts as aggregate expressions over ``annotate_sales`` rows."""
    return [
        F.count_if(~F.col("date_ok")).alias("bad_dates"),
        F.count_if(F.col("date_ok") & ~F.col("quantity_ok")).alias("bad_quantities"),
        F.count_if(F.col("kept") & F.col("sku_missing")).alias("missing_skus"),
        F.count_if(F.col("kept") & F.col("repaired")).alias("repaired_totals"),
        F.count_if(F.col("kept")).alias("sales_rows_kept"),
    ]


def observed_sales(
    raw: DataFrame, observation: Observation, tolerance: float = 0.05, date_formats: Sequence[str] = (ISO_DATE,)
) -> DataFrame:
    """``annotate_sales`` that also reports the order-line audit counts through ``observation``.

    The counts are gathered over every raw row in the same scan, and are final
    once an action over the result has run.
    """
    return annotate_sales(raw, tolerance, date_formats).observe(observation, *sales_audit_metrics())


def observed_counts(spark, observation: Observation) -> DataFrame:
    """The metrics of a finished observation as (metric, value) rows, in the order they were declared."""
    values = observation.get
    return spark.createDataFrame([(k, int(v)) for k, v in values.items()], "metric string, value bigint")


def _metrics_as_rows(counts: DataFrame) -> DataFrame:
    """Turn a one-row table of counts into (metric, value) rows."""
    typed = counts.select(*[F.col(c).cast("bigint").alias(c) for c in counts.columns])
    return typed.unpivot([], typed.columns, "metric", "value")


def input_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column count of each raw input, every row counted."""
    profiles = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.col("row_count"),
            F.lit(len(df.columns)).cast("int").alias("column_count"),
        )
        for name, df in tables.items()
    ]
    out = profiles[0]
    for p in profiles[1:]:
        out = out.unionByName(p)
    return out
