"""Jobs over all stages against plain pandas on the same rows."""

import pandas as pd
import pytest

from oracle import diff_rows, rows_of
from tradelake.functions.timecols import millis
from tradelake.operators import history, lake, wire
from tradelake.plans import history as jobs
from tradelake.plans import ingest
from tradelake.schemas import TRADE_FIELDS
from tradelake.sources.tables import read_table

FIELDS = [name for name, _ in TRADE_FIELDS]


@pytest.fixture(params=["small", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def _committed(spark, tables):
    return lake.lake_scan(read_table(spark, tables, "lake_rows"), read_table(spark, tables, "lake_commits"))


def test_every_trade_of_every_stage_occurs_once(spark, tables):
    stages = {
        "serving": history.trades_of_serving(read_table(spark, tables, "serving_trades")),
        "lake": _committed(spark, tables),
        "topic": wire.wire_decode(read_table(spark, tables, "topic_records")).where("decoded"),
        "frames": ingest.parse_frames(spark, tables),
    }
    parts = [t.select(FIELDS).toPandas().assign(source=s, rank=i) for i, (s, t) in enumerate(stages.items())]
    united = pd.concat(parts, ignore_index=True)
    united["symbol"] = united["symbol"].replace("", None)
    order = ["rank", "ingestion_time", "trade_time", "price", "quantity", "first_trade_id", "last_trade_id", "is_buyer_maker"]
    expected = united.sort_values(order).drop_duplicates(["symbol", "agg_trade_id"])

    found = jobs.complete_trade_history(spark, tables)
    assert found.columns == [*FIELDS, "source"]
    assert not diff_rows(rows_of(found.toPandas(), found.columns), rows_of(expected, found.columns), 0)
    assert expected["source"].nunique() > 1


def test_daily_delays_of_delivered_trades(spark, tables):
    key = ["symbol", "agg_trade_id"]
    records = wire.trades_topic(read_table(spark, tables, "topic_records"))
    decoded = wire.decode_records(records, ["timestamp"]).where("decoded")
    topic = decoded.select(*key, "ingestion_time", millis("timestamp").alias("published")).toPandas().groupby(key).min()
    commits = read_table(spark, tables, "lake_commits").select("file_path", "action", millis("committed_at").alias("committed"))
    rows = lake.with_path_partitions(read_table(spark, tables, "lake_rows")).select("file_path", *key)
    stored = rows.toPandas().merge(commits.where("action = 'add'").toPandas(), on="file_path")
    both = topic.join(stored.groupby(key)["committed"].min(), how="inner")
    both["date"] = pd.to_datetime(both["ingestion_time"] // 86_400_000, unit="D").dt.date
    both["to_topic"] = both["published"] - both["ingestion_time"]
    both["to_lake"] = both["committed"] - both["ingestion_time"]
    expected = both.groupby("date", as_index=False).agg(
        trades=("to_lake", "size"),
        mean_to_topic_ms=("to_topic", "mean"),
        mean_to_lake_ms=("to_lake", "mean"),
        max_to_lake_ms=("to_lake", "max"),
    )
    found = jobs.delivery_freshness(spark, tables)
    assert not diff_rows(rows_of(found.toPandas(), found.columns), rows_of(expected, found.columns))
