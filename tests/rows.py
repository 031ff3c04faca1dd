"""Builders for small raw tables written by hand in the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from larder.sources.tables import RAW_ORDER_LINES_SCHEMA

LOADED = dt.datetime(2015, 1, 1, 12, 0, tzinfo=dt.timezone.utc)


def raw_sales(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (order_date, order_time, sku, product_name, category, size, quantity, unit_price, total_price)."""
    full = []
    for i, (date, time, sku, name, category, size, qty, price, total) in enumerate(rows, start=1):
        full.append((i, i, sku, qty, date, time, price, total, size, category, None, name, LOADED))
    return spark.createDataFrame(full, RAW_ORDER_LINES_SCHEMA)


def raw_recipes(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "sku string, ingredient string, grams string")
