"""Jobs on empty tables, with padded headers, and run twice into one folder."""

import datetime as dt
import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from larder.cli import available_jobs
from larder.functions import first_date, title_label
from larder.operators.cleaning import kept_lines
from larder.plans import jobs
from larder.sources.sinks import OPEN_FILES, write_table


@pytest.fixture(scope="module")
def empty_dir(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("order_lines", "recipe_lines", "workbook_files", "stock_on_hand", "supplier_packs"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", available_jobs())
def test_empty_tables_give_typed_results(spark, sf0001, empty_dir, job):
    result = getattr(jobs, job)(spark, empty_dir)
    assert result.columns
    result.collect()


def test_padded_recipe_headers(spark, sf0001, tmp_path):
    for name in ("order_lines", "workbook_files"):
        os.symlink(f"{sf0001}/{name}.parquet", tmp_path / f"{name}.parquet")
    recipes = spark.read.parquet(f"{sf0001}/recipe_lines.parquet")
    padded = recipes.withColumnRenamed("grams", " grams ").withColumn("note", F.lit("x"))
    padded.write.parquet(str(tmp_path / "recipe_lines.parquet"))
    for job in (jobs.clean_recipes, jobs.mean_forecast_replenishment):
        assert sorted(job(spark, str(tmp_path)).collect()) == sorted(job(spark, sf0001).collect())
    assert jobs.strip_column_names(spark, str(tmp_path)).columns == ["sku", "ingredient", "grams", "note"]
    profile = {row.table_name: row.column_count for row in jobs.input_profile(spark, str(tmp_path)).collect()}
    assert profile["recipe_lines"] == 4


@pytest.mark.parametrize("job", ["streaming_daily_demand", "ingest_sales_workbooks", "clean_sales", "daily_demand_upsert"])
def test_a_second_run_into_the_same_folder_changes_nothing(spark, sf0001, tmp_path, job):
    runs = [getattr(jobs, job)(spark, sf0001, output_dir=str(tmp_path)).collect() for _ in range(2)]
    assert sorted(map(str, runs[0])) == sorted(map(str, runs[1]))


def test_dates_in_listed_formats(spark):
    texts = ["2024-02-03 10:00:00", "03-02-2024", "2/3/2024", "02/03/2024", "30-02-2024", "3-2-2024", " 2/3/2024", "2/3/2024\n", None]
    found = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "i int, d string")
    day, number = first_date("d", jobs.TILL_DATES)
    got = [(str(row[0]), row[1]) for row in found.orderBy("i").select(day, number).collect()]
    assert got == [("2024-02-03", 1), ("2024-02-03", 2), ("2024-02-03", 3), ("2024-02-03", 3)] + [("None", None)] * 5


def test_more_date_formats_only_add_lines(spark, sf0001):
    got = jobs.clean_sales_date_formats(spark, sf0001)
    iso = got.filter("date_format = 1").drop("date_format")
    assert sorted(map(str, iso.collect())) == sorted(map(str, jobs.clean_sales(spark, sf0001).collect()))
    assert {row[0] for row in got.select("date_format").distinct().collect()} == {1, 2, 3}


def test_labels(spark):
    found = spark.createDataFrame([("ember_DELUXE_l",), ("jalape_o_2go",), (None,)], "sku string").select(title_label("sku"))
    assert [row[0] for row in found.collect()] == ["Ember Deluxe L", "Jalape O 2Go", None]


def test_dropped_lines_are_counted_beside_the_result(spark, sf0001, tmp_path):
    raw = spark.read.parquet(f"{sf0001}/order_lines.parquet").count()
    for job, metric in ((jobs.parse_order_dates, "bad_dates"), (jobs.filter_valid_quantity, "bad_quantities")):
        out = str(tmp_path / metric)
        kept = job(spark, sf0001, output_dir=out).count()
        audit = spark.read.option("header", True).csv(f"{out}/cleaning_audit").collect()
        assert [tuple(row) for row in audit] == [(metric, str(raw - kept))]


def test_validation_stores_clean_and_quarantined_lines(spark, sf0001, tmp_path):
    rejected = jobs.validate_raw_sales(spark, sf0001, output_dir=str(tmp_path)).count()
    kept = kept_lines(spark.read.parquet(str(tmp_path / "lines")).withColumn("kept", F.col("kept").cast("boolean")))
    assert sorted(map(str, kept.collect())) == sorted(map(str, jobs.clean_sales(spark, sf0001).collect()))
    assert rejected + kept.count() == spark.read.parquet(f"{sf0001}/order_lines.parquet").count()


def test_partitions_are_written_without_sorting_a_whole_task(spark, tmp_path, monkeypatch):
    open_files, write = [], DataFrameWriter.parquet

    def watched(writer, path, *args, **options):
        open_files.append(int(spark.conf.get(OPEN_FILES)))
        write(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    before = spark.conf.get(OPEN_FILES)
    # Two values fit in the files kept open, twelve and a null do not.
    for values in (2, 12):
        part = F.when(F.col("id") != 5, F.col("id") % values)
        write_table(spark.range(0, 1000, 1, 1).withColumn("part", part), str(tmp_path / str(values)), ["part"])
        found = spark.read.parquet(str(tmp_path / str(values))).collect()
        assert sorted((row.id, row.part) for row in found) == [(n, n % values if n != 5 else None) for n in range(1000)]
    assert min(open_files) >= 3 and spark.conf.get(OPEN_FILES) == before


def test_intake_audit_covers_all_loaded_files(spark, sf0001, tmp_path):
    for _ in range(2):
        lines = jobs.ingest_sales_workbooks(spark, sf0001, output_dir=str(tmp_path)).count()
        audit = spark.read.option("header", True).csv(str(tmp_path / "cleaning_audit"))
        assert dict(map(tuple, audit.collect()))["sales_rows_kept"] == str(lines)


def test_report_sheets(spark, sf0001, tmp_path):
    for _ in range(2):
        cells = jobs.configured_replenishment_report(spark, sf0001, str(tmp_path), generated_at=dt.datetime(2025, 1, 1, 6))
    table = cells.toPandas()
    assert not table.duplicated(["sheet", "row", "heading"]).any()
    summary = table[(table["sheet"] == "Summary") & (table["heading"] == "Value")].set_index("row")["text"]
    assert summary[1] == "2025-01-01 06:00" and summary[3] == "14 days" and summary[8] == "15%"
    for sheet in ("Forecast by SKU", "Model Evaluation"):
        skus = table[(table["sheet"] == sheet) & (table["heading"] == "SKU")].sort_values("row")
        assert skus["row"].tolist() == list(range(1, len(skus) + 1)) and skus["text"].is_monotonic_increasing
    written = spark.read.option("header", True).csv(str(tmp_path / "sheets" / "purchase_order"))
    assert "Order Qty incl. 15% Buffer (g)" in written.columns
    assert written.count() == table[table["sheet"] == "Purchase Order"]["row"].nunique()
