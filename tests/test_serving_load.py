"""The serving load from real lake files, its table, and exact products."""

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tradelake.functions.numerals import product_decade
from tradelake.operators import lake
from tradelake.operators.serving import with_month
from tradelake.plans import lake as lake_jobs
from tradelake.plans import serving as serving_jobs

# Made-up trades: an escaped symbol, a numeric-looking one, and two days.
TRADES = [(s, i, "1.50", "2", i, i, 1_700_000_000_000 + i * 40_000_000, True, 5) for s in ("A/B+C", "007") for i in range(6)]
FIELDS = (
    "symbol string, agg_trade_id long, price string, quantity string, first_trade_id long,"
    "last_trade_id long, trade_time long, is_buyer_maker boolean, ingestion_time long"
)


def test_table_shows_every_load_and_prunes_folders(spark, small, tmp_path):
    first = lake_jobs.lake_to_serving(spark, small, f"{tmp_path}/load", "loaded_trades")
    rows = first.count()
    assert rows and spark.table("loaded_trades").count() == rows
    symbol, month = first.select("symbol", "month").where("symbol is not null and month is not null").first()
    once = first.where((F.col("symbol") == symbol) & (F.col("month") == month)).count()
    lake_jobs.lake_to_serving(spark, small, f"{tmp_path}/again", "loaded_trades")
    table = spark.table("loaded_trades")
    assert table.count() == 2 * rows
    found = table.where((F.col("symbol") == symbol) & (F.col("month") == month))
    plan = found._jdf.queryExecution().executedPlan().toString()
    filters = plan[plan.index("PartitionFilters") :].split("]")[0]
    assert "symbol" in filters and "month" in filters
    assert once and found.count() == 2 * once
    spark.sql("DROP TABLE loaded_trades")


@pytest.mark.parametrize(
    "a, b",
    [
        ("999.99999999999999999999", "1"),
        ("1000.00000000000000000000", "1"),
        ("0.000000000000000000000000001", "10"),
        ("9" * 60, "0." + "0" * 30 + "9" * 45),
        ("31622776601683793319988935444327185337", "31622776601683793319988935444327185338"),
        ("17.2500", "0.30"),
        ("3", "3"),
    ],
)
def test_decade_of_a_product_is_exact(spark, a, b):
    product, decade = Fraction(a) * Fraction(b), -100
    while Fraction(10) ** (decade + 1) <= product:
        decade += 1
    row = spark.createDataFrame([(a, b)], "a string, b string").select(product_decade("a", "b")).first()
    assert row[0] == decade


def test_compaction_moves_the_table(spark, small, tmp_path):
    lake_jobs.lake_to_serving(spark, small, f"{tmp_path}/load", "compacted_trades")
    moved = serving_jobs.serving_compaction(spark, small, f"{tmp_path}/compacted", "compacted_trades")
    table = spark.table("compacted_trades").select(moved.columns)
    assert table.exceptAll(moved).isEmpty() and moved.exceptAll(table).isEmpty()
    spark.sql("DROP TABLE compacted_trades")
