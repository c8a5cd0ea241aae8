"""Jobs without a reference statement, checked against brute force in pandas,
exact round trips, or their stated error bounds."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tradelake.operators import market as market_ops
from tradelake.operators import serving as serving_ops
from tradelake.plans import ingest, lake, market, serving, topic
from tradelake.sources.tables import read_table


def _pdf(df):
    return df.toPandas()


@pytest.fixture(scope="module")
def bars(spark, small):
    return _pdf(market.ohlcv_1m(spark, small))


def test_ewma_matches_sequential_recurrence(spark, small, bars):
    got = _pdf(market.ewma_close(spark, small)).sort_values(["symbol", "bar_start"])
    exp = []
    for sym, g in bars.sort_values(["symbol", "bar_start"]).groupby("symbol", sort=True):
        y = None
        for close in g["close"]:
            y = close if y is None else 0.1 * close + 0.9 * y
            exp.append((sym, y))
    assert len(got) == len(exp)
    for (sym, y), (_, row) in zip(exp, got.iterrows()):
        assert row["symbol"] == sym
        assert math.isclose(row["ewma"], y, rel_tol=1e-9)


def test_quantiles_within_rank_error(spark, small):
    got = _pdf(market.ingestion_latency_quantiles(spark, small)).set_index("symbol")
    trades = _pdf(
        serving_ops.dedupe_trades(read_table(spark, small, "serving_trades")).select(
            "symbol", market_ops.latency_ms().alias("lat")
        )
    )
    for sym, g in trades.groupby("symbol"):
        lat = np.sort(g["lat"].to_numpy())
        n = len(lat)
        assert got.loc[sym, "trades"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            exact_rank = max(1, math.ceil(q * n))
            value = got.loc[sym, col]
            rank = int(np.searchsorted(lat, value, side="right"))
            assert value in lat
            if n < 100:
                assert value == lat[exact_rank - 1]
            else:
                assert abs(rank - exact_rank) <= math.ceil(0.01 * n)


def test_distinct_trades_approx_bounds(spark, small):
    got = _pdf(lake.distinct_trades_approx(spark, small)).set_index("date")
    scanned = _pdf(lake.lake_scan(spark, small).select("date", "symbol", "agg_trade_id"))
    for date, g in scanned.groupby("date", dropna=False):
        exact = len(g.drop_duplicates())
        assert got.loc[date, "rows"] == len(g)
        if exact < 1000:
            assert got.loc[date, "approx_trades"] == exact
        else:
            assert abs(got.loc[date, "approx_trades"] - exact) <= 0.03 * exact


def test_clustered_order_positions(spark, small):
    got = _pdf(serving.clustered_order(spark, small))
    assert sorted(got["position"]) == list(range(1, len(got) + 1))
    got["sym_bytes"] = got["symbol"].map(lambda s: s.encode("utf-8"))
    ordered = got.sort_values("position")
    keys = list(zip(ordered["sym_bytes"], ordered["month"], ordered["trade_time"], ordered["agg_trade_id"]))
    assert keys == sorted(keys)


def test_serving_compaction_keeps_every_row(spark, small):
    source = read_table(spark, small, "serving_trades")
    got = serving.serving_compaction(spark, small)
    expected = serving_ops.with_month(source)
    assert got.exceptAll(expected.select(*got.columns)).count() == 0
    assert expected.select(*got.columns).exceptAll(got).count() == 0


def test_lake_compaction_keeps_every_row(spark, small, tmp_path):
    rows, commits = read_table(spark, small, "lake_rows"), read_table(spark, small, "lake_commits")
    out = str(tmp_path / "lake")
    summary = lake.compact_lake(rows, commits, out)
    from tradelake.sinks.files import read_lake

    written = read_lake(spark, out)
    expected = lake.lake_scan(spark, small)
    assert written.exceptAll(expected.select(*written.columns)).count() == 0
    assert expected.select(*written.columns).exceptAll(written).count() == 0
    assert summary.agg(F.sum("rows")).first()[0] == expected.count()
    assert summary.agg(F.max("files")).first()[0] >= 1


def test_symbol_case_conflicts_brute_force(spark, small):
    got = {r.canonical: (list(r.variants), r.frames) for r in ingest.symbol_case_conflicts(spark, small).collect()}
    listed = [r.symbol for r in read_table(spark, small, "symbols").select("symbol").collect()]
    fed = [r.symbol for r in ingest.parse_frames(spark, small).select("symbol").collect()]
    groups = {}
    for s in set(listed) | set(fed):
        groups.setdefault(s.strip().upper(), set()).add(s)
    expected = {}
    for canon, variants in groups.items():
        if len(variants) >= 2:
            frames = sum(1 for s in fed if s.strip().upper() == canon)
            expected[canon] = (sorted(variants, key=lambda t: t.encode("utf-8")), frames)
    assert got == expected


def test_frames_lake_reconciliation_brute_force(spark, small):
    got = _pdf(ingest.frames_lake_reconciliation(spark, small)).set_index("symbol")
    f = set(map(tuple, _pdf(ingest.parse_frames(spark, small).select("symbol", "agg_trade_id")).to_numpy().tolist()))
    l = set(map(tuple, _pdf(lake.lake_scan(spark, small).select("symbol", "agg_trade_id")).to_numpy().tolist()))
    for sym in {s for s, _ in f | l}:
        fs = {p for p in f if p[0] == sym}
        ls = {p for p in l if p[0] == sym}
        row = got.loc[sym]
        assert (row.in_frames, row.in_lake, row.in_both, row.only_frames, row.only_lake) == (
            len(fs), len(ls), len(fs & ls), len(fs - ls), len(ls - fs))


def test_topic_to_lake_round_trip(spark, small):
    decoded = topic.wire_decode(spark, small).where("decoded")
    lake_rows = topic.topic_to_lake(spark, small)
    cols = ["symbol", "agg_trade_id", "price", "quantity", "first_trade_id", "last_trade_id", "trade_time", "is_buyer_maker", "ingestion_time"]
    assert lake_rows.select(*cols).exceptAll(decoded.select(*cols)).count() == 0
    assert decoded.select(*cols).exceptAll(lake_rows.select(*cols)).count() == 0


def test_frames_to_serving_is_parse_frames(spark, small):
    served = ingest.frames_to_serving(spark, small)
    parsed = ingest.parse_frames(spark, small)
    back = served.select("symbol", "agg_trade_id", "price", "quantity", F.unix_millis("trade_time").alias("trade_time"),
                         F.unix_millis("ingestion_time").alias("ingestion_time"))
    want = parsed.select("symbol", "agg_trade_id", "price", "quantity", "trade_time", "ingestion_time")
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_range_scan_brute_force(spark, small):
    got = serving.serving_range_scan(spark, small)
    table = read_table(spark, small, "serving_trades")
    top = _pdf(table.groupBy("symbol").count())
    top["b"] = top["symbol"].map(lambda s: s.encode("utf-8"))
    busiest = top.sort_values(["count", "b"], ascending=[False, True]).iloc[0]["symbol"]
    want = table.where((F.col("symbol") == busiest) & (F.unix_millis("trade_time") >= serving.RANGE_START_MS)
                       & (F.unix_millis("trade_time") < serving.RANGE_END_MS))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _decoded_fields(framed):
    from tradelake.operators import wire

    rows = framed.select(F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"), "value")
    decoded = wire.decode_records(rows, ["partition", "offset"])
    assert decoded.where(~F.col("decoded")).count() == 0
    return decoded.drop("partition", "offset", "decoded")


def test_frames_to_topic_values_decode_to_parsed_frames(spark, small):
    published = ingest.frames_to_topic(spark, small)
    assert published.where(F.col("topic") != "trades.agg").count() == 0
    decoded = _decoded_fields(published)
    parsed = ingest.parse_frames(spark, small)
    assert decoded.exceptAll(parsed).count() == 0 and parsed.exceptAll(decoded).count() == 0
    keys = published.select(F.decode("key", "UTF-8").alias("symbol"))
    assert keys.exceptAll(parsed.select("symbol")).count() == 0


def test_wire_encode_decodes_to_serving_rows(spark, small):
    encoded = topic.wire_encode(spark, small)
    decoded = _decoded_fields(encoded)
    source = read_table(spark, small, "serving_trades").select(
        "symbol", "agg_trade_id", "price", "quantity", "first_trade_id", "last_trade_id",
        F.unix_millis("trade_time").alias("trade_time"), "is_buyer_maker",
        F.unix_millis("ingestion_time").alias("ingestion_time"),
    )
    assert decoded.exceptAll(source).count() == 0 and source.exceptAll(decoded).count() == 0


def test_stray_percent_signs_stay_in_symbols(spark):
    from tradelake.functions.paths import unescape

    texts = spark.createDataFrame([("a%b%2Fc+%",)], "t string")
    assert texts.select(unescape("t")).first()[0] == "a%b/c+%"
