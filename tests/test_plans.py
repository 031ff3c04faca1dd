"""Plan shapes: queries that use one aggregate several times read the order lines once."""

import pytest

from larder.plans import jobs

SINGLE_SCAN = [
    "price_histogram_by_size",
    "weekday_hour_pivot",
    "weekly_sku_actuals",
    "daily_order_summary",
    "deduplicated_daily_demand",
    "category_revenue_share",
    "sku_lifecycle",
]


def final_plan(df, capsys) -> str:
    df.collect()
    capsys.readouterr()
    df.explain()
    text = capsys.readouterr().out
    assert "isFinalPlan=true" in text
    return text.split("== Initial Plan ==")[0]


@pytest.mark.parametrize("name", SINGLE_SCAN)
def test_query_reads_the_order_lines_once(spark, sf0001, name, capsys):
    plan = final_plan(getattr(jobs, name)(spark, sf0001), capsys)
    scans = [line for line in plan.splitlines() if "Scan parquet" in line and "order_lines" in line]
    assert len(scans) == 1, plan


def test_histogram_broadcasts_only_the_size_ranges(spark, sf0001, capsys):
    plan = final_plan(jobs.price_histogram_by_size(spark, sf0001), capsys)
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "BroadcastExchange" in line:
            depth = len(line) - len(line.lstrip(" :+-"))
            below = []
            for deeper in lines[i + 1 :]:
                if len(deeper) - len(deeper.lstrip(" :+-")) <= depth:
                    break
                below.append(deeper)
            # Whatever is broadcast sits above an aggregate, never directly on the scan.
            assert any("HashAggregate" in b or "QueryStage" in b for b in below), plan


def test_command_line_runs_a_job(spark, sf0001, tmp_path):
    from larder import cli

    assert "replenishment_run" in cli.available_jobs() and "clean_sales" in cli.available_jobs()
    out = cli.main(["top_skus", sf0001, str(tmp_path / "top")])
    assert spark.read.parquet(out).count() == 6
