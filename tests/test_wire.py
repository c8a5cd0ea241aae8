"""Binary trade records: golden bytes, varint examples, round trips."""

import zlib

import pyarrow as pa
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType
from tradelake.operators import ingest, wire
from tradelake.schemas import TRADE

# A made-up trade with schema id 1, encoded by hand after the Avro
# specification: header, then the body field by field (symbol, id, price,
# quantity, first and last fill id, trade time, buyer-is-maker, ingestion time).
GOLDEN = bytes.fromhex(
    "00" "00000001"
    "0c" "4b4f56412d58"
    "d804"
    "0a" "332e323530"
    "02" "38"
    "8001"
    "8201"
    "80897a"
    "01"
    "09"
)
TRADE_C = ("KOVA-X", 300, "3.250", "8", 64, 65, 1_000_000, True, -5)


def test_encode_matches_golden_bytes(spark):
    df = spark.createDataFrame([TRADE_C], TRADE)
    value = wire.encode_trades(df).select("value").first()[0]
    assert bytes(value) == GOLDEN


texts = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=80)
longs = st.integers(min_value=-(2**63), max_value=2**63 - 1)


def test_header_split(spark):
    schema = StructType([StructField("value", BinaryType())])
    rows = [(GOLDEN,), (b"\x01\xff\xff\xff\xfe",), (b"\x00\x00",), (None,)]
    df = spark.createDataFrame(rows, schema).select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"), "value"
    )
    got = [(r.magic_byte, r.schema_id, None if r.body is None else bytes(r.body)) for r in wire.wire_header(df).orderBy("offset").collect()]
    assert got == [(0, 1, GOLDEN[5:]), (1, -2, b""), (None, None, None), (None, None, None)]


def test_strict_decode_fails_on_bad_record(spark):
    schema = StructType([StructField("value", BinaryType())])
    df = spark.createDataFrame([(GOLDEN,), (b"\x00\x00\x00\x00\x01\x02",)], schema).select(
        F.lit("trades.agg").alias("topic"), F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"), "value"
    )
    with pytest.raises(Exception, match="undecodable"):
        wire.wire_decode_strict(df).collect()
    assert wire.wire_decode_strict(df.limit(1)).count() == 1


def test_keyed_partition_is_crc32_mod_n(spark):
    symbols = ["NOVAUSDZ", "novausdz", "NOVAUSDZ ", "ŽELTAUSDZ", "007", "KOVA/USDZ"]
    df = spark.createDataFrame([(s, 1) for s in symbols], "symbol string, agg_trade_id long")
    got = {r.symbol: (bytes(r.key), r.partition) for r in ingest.keyed_records(df).collect()}
    for s in symbols:
        key = s.encode("utf-8")
        assert got[s] == (key, zlib.crc32(key) % 12)
