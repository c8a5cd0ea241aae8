"""Loads through lake files, and live boards and bars, on made-up trades."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tradelake.operators import ingest, lake, serving, wire
from tradelake.plans import ingest as ingest_jobs
from tradelake.plans import loads
from tradelake.plans import serving as serving_jobs
from tradelake.plans.ingest import topic_records_of
from tradelake.plans.topic import decoded_lake_rows
from tradelake.functions.paths import unescape
from tradelake.schemas import LAKE_COMMITS, LAKE_ROWS, SYMBOLS, TOPIC_RECORDS, TRADE
from tradelake.sinks.files import append_serving, append_to_lake, create_serving_table, write_lake
from tradelake.sources.tables import read_table
from tradelake.streaming.lake import LAKE_FILE

HOUR = 3_600_000
NOW = 1_700_000_000_000


def _records(spark, trades, first_offset=0):
    """Topic records of trades, and one that does not decode."""
    encoded = topic_records_of(spark.createDataFrame(trades, TRADE)).collect()
    rows = [(r.key, bytes(r.value), r.topic, 0, first_offset + k, None, 0) for k, r in enumerate(encoded)]
    return spark.createDataFrame([*rows, (None, b"\x00", wire.TRADES_TOPIC, 1, first_offset, None, 0)], TOPIC_RECORDS)


def _trade(symbol, number, time=NOW, ingested=None, price="1.50", quantity="2"):
    return symbol, number, price, quantity, number, number, time, True, time if ingested is None else ingested


def test_second_load_adds_new_files_only(spark, tmp_path):
    out, far = f"{tmp_path}/out", 2**62
    symbols = ["007", "A/B+C", "50% é", " x ", "", "abc"]
    first = [_trade(s, k, NOW + k * HOUR) for k, s in enumerate(symbols)] + [_trade("007", 0), _trade("007", 9, far, NOW)]
    later = [_trade(s, k + 10, NOW - k * HOUR) for k, s in enumerate(symbols)]
    assert loads.records_to_serving(_records(spark, first), out, "carried_trades").count() == len(first)
    files = {r.f for r in spark.table("carried_trades").select(F.col("_metadata.file_path").alias("f")).distinct().collect()}
    # Left by a run that ended before it listed its files.
    write_lake(lake.partition_columns(spark.createDataFrame([_trade("abc", 99)], TRADE)), f"{out}/lake")
    table = loads.records_to_serving(_records(spark, later, 50), out, "carried_trades")
    rows = table.collect()
    assert sorted((r.symbol or "", r.agg_trade_id) for r in rows) == sorted((t[0], t[1]) for t in first + later)
    assert {r.symbol for r in rows} == {*symbols, None} - {""}
    assert files < {r.f for r in spark.table("carried_trades").select(F.col("_metadata.file_path").alias("f")).distinct().collect()}
    kept = spark.read.parquet(f"{out}/serving_times_out_of_range").collect()
    assert [(r.agg_trade_id, r.trade_time) for r in kept] == [(9, far)]
    assert spark.read.parquet(f"{out}/quarantine").count() == 2
    spark.sql("DROP TABLE carried_trades")


def test_every_decodable_record_is_carried(spark, small, tmp_path):
    found = loads.topic_to_serving(spark, small, f"{tmp_path}/out", "all_records")
    decoded, _ = decoded_lake_rows(read_table(spark, small, "topic_records"))
    expected = ingest_jobs.serving_rows_from_trades(decoded).withColumn("symbol", F.when(F.col("symbol") != "", F.col("symbol")))
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
    spark.sql("DROP TABLE all_records")


def _lake_rows(spark, root):
    files = spark.read.schema(LAKE_FILE).option("recursiveFileLookup", "true").parquet(root)
    return files.select(unescape("_metadata.file_path").alias("file_path"), "*")


def test_backfill_adds_what_the_lake_lacks_once(spark, tmp_path):
    root, log = f"{tmp_path}/lake", f"{tmp_path}/commits"
    held = [_trade("A/B", 2, price="9"), _trade("", 5)]
    append_to_lake(lake.partition_columns(spark.createDataFrame(held, TRADE)), root, log)
    # No commit lists this file.
    write_lake(lake.partition_columns(spark.createDataFrame([_trade("abc", 4)], TRADE)), root)
    first = _trade("A/B", 1, NOW, NOW + 1, "3")
    trades = [_trade("A/B", 1, NOW, NOW + 2), first, _trade("A/B", 2), _trade("", 3), _trade("", 5), _trade("abc", 4)]
    for expected in ([first, (None, *_trade("", 3)[1:]), _trade("abc", 4)], []):
        rows, commits = _lake_rows(spark, root), spark.read.schema(LAKE_COMMITS).parquet(log)
        added = loads.backfill_lake(_records(spark, trades), rows, commits, root, log)
        assert {tuple(r)[:9] for r in added.collect()} == set(expected) and added.count() == len(expected)
    batches = spark.read.schema(LAKE_COMMITS).parquet(log).groupBy("batch_id").count().collect()
    assert {r.batch_id: r["count"] for r in batches} == {0: 2, 1: 3}


def test_tasks_that_write_a_lake_create_about_as_many_files(spark, tmp_path):
    day = 24 * HOUR
    busy = [_trade("abc", k, NOW + k // 10 * day) for k in range(200)]
    rare = [_trade("xyz", k, NOW + k * day) for k in range(40)]
    write_lake(lake.partition_columns(spark.createDataFrame(busy + rare, TRADE)), f"{tmp_path}/lake")
    tasks = [file.name.split("-")[1] for file in tmp_path.glob("lake/*/*/*/part-*.parquet")]
    assert max(map(tasks.count, tasks)) < 20


def test_repair_writes_wrong_partitions_only(spark, tmp_path):
    def serving_rows(trades):
        return serving.with_month(lake.serving_rows(spark.createDataFrame(trades, TRADE)))

    def files():
        found = spark.table("repaired_trades").select("symbol", "month", F.col("_metadata.file_path").alias("f"))
        return {tuple(r) for r in found.distinct().collect()}

    odd, month = "O'x\\y %é", 31 * 24 * HOUR
    right, doubled, missed = _trade("abc", 1), _trade(odd, 2), _trade(odd, 3)
    far, unknown, nameless = _trade("new", 4, NOW + month), _trade(odd, 9), _trade(None, 5)
    in_lake = [right, doubled, missed, far, nameless]
    paths = {t[0]: f"made-up/symbol={(t[0] or '').replace('%', '%25')}/date=2023-11-14/hour=22/{k}.parquet" for k, t in enumerate(in_lake)}
    rows = spark.createDataFrame([(paths[t[0]], *t[1:]) for t in in_lake], LAKE_ROWS)
    commits = spark.createDataFrame([(0, path, 1, "add", None) for path in paths.values()], LAKE_COMMITS)

    create_serving_table(spark, "repaired_trades", f"{tmp_path}/serving")
    append_serving(serving_rows([right, doubled, doubled, unknown, unknown, nameless, nameless]), "repaired_trades")
    before = files()
    assert serving_jobs.repair_serving(spark, "repaired_trades", rows, commits, f"{tmp_path}/first") == 3
    assert {f[0] for f in before & files()} == {"abc"}
    expected = serving_rows([*in_lake, unknown, unknown])
    table = spark.table("repaired_trades").select(expected.columns)
    assert table.exceptAll(expected).isEmpty() and expected.exceptAll(table).isEmpty()
    assert serving_jobs.repair_serving(spark, "repaired_trades", rows, commits, f"{tmp_path}/second") == 0
    # Later loads follow the partitions that moved.
    append_serving(serving_rows([_trade(odd, 10)]), "repaired_trades")
    assert spark.table("repaired_trades").where(F.col("symbol") == odd).count() == 5
    spark.sql("DROP TABLE repaired_trades")


def test_frames_are_parsed_once_a_job(spark, small, tmp_path):
    frames, listed = read_table(spark, small, "trade_frames"), read_table(spark, small, "symbols")
    outcome = ingest.classified_trades(frames, listed).persist()
    outputs = outcome.where("trade is not null").select("trade.*"), outcome.where("reject is not null").select("reject.*")
    for output in outputs:
        plan = output._jdf.queryExecution().optimizedPlan().toString()
        assert plan.startswith(("Project", "Filter")) and "InMemoryRelation" in plan
        assert "parse_json" not in plan.split("InMemoryRelation")[0]
    outcome.unpersist()


def test_ids_at_both_ends_of_the_range(spark):
    low, high = -(2**63), 2**63 - 1
    rows = [("x", k, None, "1", "1", a, b, True, None, None, None) for k, a, b in ((low, low, low + 5), (low + 3, high, high), (high, low, high))]
    trades = spark.createDataFrame(rows, "symbol string, agg_trade_id long, trade_time timestamp, price string, quantity string, first_trade_id long, last_trade_id long, is_buyer_maker boolean, ingestion_time timestamp, date date, hour int")
    gaps = {(r.after_id, r.before_id): r.missing for r in serving.trade_id_gaps(trades).collect()}
    assert gaps == {(low, low + 3): 2, (low + 3, high): None}
    assert [tuple(r) for r in serving.fill_range_islands(trades).collect()] == [("x", low, high, 3, None)]
    islands = serving.fill_range_islands(trades.limit(2)).collect()
    assert sorted((r.island_first, r.fills) for r in islands) == [(low, 6), (high, 1)]


def test_range_scan_reads_the_months_of_its_range(spark, small):
    found = serving_jobs.serving_range_scan(spark, small)
    plan = found._jdf.queryExecution().executedPlan().toString()
    filters = plan[plan.index("PartitionFilters") :].split("], ")[0]
    assert "symbol" in filters and "202501" in filters and "202502" in filters and "202503" not in filters
    history = read_table(spark, small, "serving_trades")
    expected = serving.range_scan(history, serving.busiest_symbol(history), serving_jobs.RANGE_START_MS, serving_jobs.RANGE_END_MS)
    assert found.count() and found.columns == expected.columns
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


FRAME = (
    '{{"stream": "{0}@aggTrade", "data": {{"s": "{1}", "a": {2}, "p": "{3}", "q": "{4}", "f": {5}, "l": {6}, "T": {7}, "m": true}}}}'
)


def _land(spark, folder, trades):
    """Land trades as frames, in one new file."""
    rows = [(FRAME.format(t[0].lower(), *t[:7]), t[8], "made-up") for t in trades]
    spark.createDataFrame(rows, "value string, arrival_ms long, landed_file string").coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture(scope="module")
def symbols(spark):
    return spark.createDataFrame([(s, None, None, None, True, None, None, None) for s in ("AAA", "BBB")], SYMBOLS)
