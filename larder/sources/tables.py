"""Raw input tables, read with explicit schemas.

Every till cell except the ids and the load time is text, so bad cells reach
the cleaning operators instead of failing the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_SALES_TEXT_COLUMNS = [
    "sku",
    "quantity",
    "order_date",
    "order_time",
    "unit_price",
    "total_price",
    "size",
    "category",
    "ingredient_list",
    "product_name",
]

RAW_ORDER_LINES_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType()), T.StructField("order_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in RAW_SALES_TEXT_COLUMNS]
    + [T.StructField("loaded_at", T.TimestampType())]
)

WORKBOOK_FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

CLEAN_SALES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("order_time", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("size", T.StringType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("total_price", T.DoubleType()),
        T.StructField("ingredient_list", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Location of one parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw till order lines: ids, text cells and the feed arrival time."""
    return spark.read.schema(RAW_ORDER_LINES_SCHEMA).parquet(table_path(data_dir, "order_lines"))


def read_recipe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw bill-of-materials lines, all text, under the file's own headers (which may be padded)."""
    raw = spark.read.parquet(table_path(data_dir, "recipe_lines"))
    return raw.select([raw[f"`{name}`"].cast("string").alias(name) for name in raw.columns])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A typed table of the data folder, such as ``stock_on_hand`` or ``supplier_packs``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spreadsheet export folder as a table of (path, modified_at, length, content)."""
    return spark.read.schema(WORKBOOK_FILES_SCHEMA).parquet(table_path(data_dir, "workbook_files"))
