"""The record contract on hand-made frames; each case names its rule."""

import pytest

from tradelake.plans import ingest as ingest_jobs
from tradelake.operators import ingest

SYMBOLS = [("NOVAUSDZ", True), ("PELUUSDZ", False), ("ŽELTA", True)]

# Made-up frames for the test, with their expected reject reason.
OK = '{"stream":"novausdz@aggTrade","data":{"e":"aggTrade","E":1,"s":"NOVAUSDZ","a":5,"p":"17.2500","q":"0.30","f":1,"l":2,"T":1700000000000,"m":false,"M":true}}'
CASES = [
    (OK, None),
    ("  " + OK + "\r\n", None),
    (OK.replace('"s":"NOVAUSDZ"', '"s":"OTHER"'), None),
    (OK.replace('"17.2500"', '"abc"'), None),
    (OK.replace('"17.2500"', '""'), None),
    ('{"stream":"želta@aggTrade","data":{"s":"X","a":1,"p":"1","q":"1","f":1,"l":1,"T":1,"m":true}}', None),
    (OK.replace('"M":true', '"M":true,"M":false'), None),
    (OK.replace("1700000000000", "9223372036854775807"), None),
    (OK.replace("1700000000000", "-9223372036854775808"), None),
    (OK + " {}", "malformed"),
    (OK + "x", "malformed"),
    (OK + "}", "malformed"),
    (OK + ' "}"', "malformed"),
    (OK.replace('"e":"aggTrade"', r'"e":"}{ \" ]["'), None),
    (OK.replace('"E":1', '"E":[{"x":[1]}]'), None),
    (OK.replace('"E":1', '"E":[{"x":[1]}]') + "{}", "malformed"),
    (OK[:-3], "malformed"),
    ("null", "malformed"),
    ("[1]", "malformed"),
    ("", "malformed"),
    ("ping", "malformed"),
    ("{}", "not_subscribed"),
    (OK.replace("novausdz@aggTrade", "peluusdz@aggTrade"), "not_subscribed"),
    (OK.replace("novausdz@aggTrade", "novausdz@kline_1m"), "not_subscribed"),
    (OK.replace("novausdz@aggTrade", "NOVAUSDZ@aggTrade"), "not_subscribed"),
    ('{"stream":"novausdz@aggTrade"}', "no_data"),
    ('{"stream":"novausdz@aggTrade","data":[1]}', "no_data"),
    (OK.replace('"q":"0.30",', ""), "missing_field"),
    (OK.replace('"m":false,', ""), "missing_field"),
    (OK.replace('"T":1700000000000', '"T":null'), "missing_field"),
    (OK.replace('"m":false,"M":true', '"M":true'), "missing_field"),
    (OK.replace('"17.2500"', "17.2500"), "wrong_type"),
    (OK.replace('"a":5', '"a":"5"'), "wrong_type"),
    (OK.replace('"a":5', '"a":5.0'), "wrong_type"),
    (OK.replace('"a":5', '"a":5e0'), "wrong_type"),
    (OK.replace('"a":5', '"a":9223372036854775808'), "wrong_type"),
    (OK.replace('"m":false', '"m":0'), "wrong_type"),
]


@pytest.fixture(scope="module")
def checked(spark):
    frames = spark.createDataFrame(
        [(v, i, "f") for i, (v, _) in enumerate(CASES)], "value string, arrival_ms long, landed_file string"
    )
    symbols = spark.createDataFrame(SYMBOLS, "symbol string, subscribed boolean")
    return {r.arrival_ms: r.reject_reason for r in ingest.record_contract(frames, symbols).collect()}, frames, symbols


@pytest.mark.parametrize("i", range(len(CASES)))
def test_reason(checked, i):
    assert checked[0][i] == CASES[i][1], CASES[i][0]


def test_projection_copies_text_exactly(checked):
    _, frames, symbols = checked
    rows = ingest.parse_frames(frames, symbols).where("agg_trade_id = 5 and symbol = 'NOVAUSDZ'").collect()
    assert {(r.price, r.quantity, r.is_buyer_maker, r.ingestion_time) for r in rows} >= {("17.2500", "0.30", False, 0)}


def test_filter_on_the_reason_checks_each_field_once(checked):
    _, frames, symbols = checked
    plan = ingest.parse_frames(frames, symbols)._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter " in line and "schemaOfVariant" in line]


def test_accepted_plus_rejected_is_everything(checked):
    _, frames, symbols = checked
    counts = ingest.delivery_counts(frames, symbols)
    assert counts.groupBy().sum("frames").first()[0] == len(CASES)


def test_quarantine_replay_recovers_only_harmless_faults(spark, tmp_path):
    # Frames made up for the test.
    def frame(**changed):
        data = {"s": '"AB"', "a": "1", "p": '"1.0"', "q": '"2"', "f": "3", "l": "4", "T": "5", "m": "true"} | changed
        return '{"stream": "ab@aggTrade", "data": {%s}}' % ", ".join(f'"{k}": {v}' for k, v in data.items())

    recovered = {
        frame(a='"-7"', p="1.50"): (-7, "1.50", "2"),
        frame(q="1e5", p="10"): (1, "10", "1e5"),
        frame(T='"9223372036854775807"', q='"a\\u00e9 "'): (1, "1.0", "aé "),
    }
    kept = [
        frame(a="1.0"), frame(a="1e2"), frame(a='"1.0"'), frame(a='" 1"'), frame(a='"1\\n"'), frame(a='"+1"'),
        frame(l='"9223372036854775808"'), frame(m='"true"'), frame(s="5", p="1"), frame(p="true"), frame(p="[1]"),
        frame(f="null"), "{",
    ]
    texts = [*recovered, *kept, frame()]
    folder = str(tmp_path)
    frames = spark.createDataFrame([(t, 9, "f") for t in texts], "value string, arrival_ms long, landed_file string")
    frames.write.parquet(f"{folder}/trade_frames.parquet")
    symbols = spark.createDataFrame([("AB", True)], "symbol string, subscribed boolean")
    symbols.write.parquet(f"{folder}/symbols.parquet")
    rows = ingest_jobs.quarantine_replay(spark, folder, out=f"{folder}/out").collect()
    assert sorted((r.agg_trade_id, r.price, r.quantity) for r in rows) == sorted(recovered.values())
    assert {r.ingestion_time for r in rows} == {9}
    left = spark.read.parquet(f"{folder}/out/quarantine").collect()
    assert sorted(r.value for r in left) == sorted(kept)
