"""Framed binary trade records: encode, split the header, decode.

Decoding maps Arrow batches of each input partition through the vectorized
decoder, so it keeps the input's partitioning and never shuffles.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from tradelake.functions import avro
from tradelake.functions.timecols import millis
from tradelake.schemas import TRADE_FIELDS
from tradelake.session import ship_package

TRADES_TOPIC = "trades.agg"
SCHEMA_ID = 1


def encode_trades(trades: DataFrame, schema_id: int = SCHEMA_ID) -> DataFrame:
    """Append ``value``, the framed record of each nine-field trade row."""
    fields = {name: F.col(name) for name, _ in TRADE_FIELDS}
    return trades.withColumn("value", avro.framed_value(fields, schema_id))


def wire_encode(serving: DataFrame, schema_id: int = SCHEMA_ID) -> DataFrame:
    """Re-publish serving rows as framed records; times as whole epoch ms."""
    fields = {name: F.col(name) for name, _ in TRADE_FIELDS}
    fields["trade_time"] = millis("trade_time")
    fields["ingestion_time"] = millis("ingestion_time")
    return serving.select(
        "symbol", "agg_trade_id", avro.framed_value(fields, schema_id).alias("value")
    )


def wire_header(records: DataFrame) -> DataFrame:
    """Split each value into magic byte, schema id and body, checking nothing."""
    return records.select(
        "topic",
        "partition",
        "offset",
        avro.magic_byte("value").alias("magic_byte"),
        avro.schema_id("value").alias("schema_id"),
        avro.body("value").alias("body"),
    )


def _decoded_schema(passthrough: StructType) -> StructType:
    fields = list(passthrough.fields) + [StructField("decoded", BooleanType(), True)]
    fields += [StructField(name, dtype, True) for name, dtype in TRADE_FIELDS]
    return StructType(fields)


def decode_records(records: DataFrame, keep: list, value: str = "value") -> DataFrame:
    """Decode framed values; adds ``decoded`` and the nine fields.

    Rows whose body does not decode (null, under 5 bytes, truncated, bad
    text or boolean) get ``decoded`` false and null fields.  ``keep`` names
    the input columns carried through.
    """
    ship_package(records.sparkSession)
    inputs = records.select(*keep, value)
    passthrough = StructType([inputs.schema[c] for c in keep])
    out_schema = _decoded_schema(passthrough)
    names = [f.name for f in out_schema.fields]

    def decode_batches(batches):
        for batch in batches:
            ok, columns = avro.decode_values(batch.column(value))
            arrays = [batch.column(c) for c in keep]
            arrays.append(pa.array(ok, pa.bool_()))
            arrays += [columns[name] for name, _ in TRADE_FIELDS]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return inputs.mapInArrow(decode_batches, out_schema)


def trades_topic(records: DataFrame, topic: str = TRADES_TOPIC) -> DataFrame:
    return records.where(F.col("topic") == topic)


def wire_decode(records: DataFrame) -> DataFrame:
    """Permissive decode of the trades topic: one row per record."""
    return decode_records(trades_topic(records), ["partition", "offset"])


def require_decoded(decoded: DataFrame) -> DataFrame:
    """Fail the job at the first record that does not decode."""
    check = F.when(F.col("decoded"), F.lit(True)).otherwise(
        F.raise_error(
            F.concat(
                F.lit("undecodable trade record at partition "),
                F.col("partition").cast("string"),
                F.lit(" offset "),
                F.col("offset").cast("string"),
            )
        )
    )
    return decoded.where(check).drop("decoded")


def wire_decode_strict(records: DataFrame) -> DataFrame:
    """Fail-fast decode: every trades record decodes, or the job fails."""
    return require_decoded(wire_decode(records))


def schema_id_census(records: DataFrame) -> DataFrame:
    """Records and decodable records per topic, magic byte and schema id."""
    headed = records.select(
        "topic",
        avro.magic_byte("value").alias("magic_byte"),
        avro.schema_id("value").alias("schema_id"),
        "value",
    )
    checked = decode_records(headed, ["topic", "magic_byte", "schema_id"])
    return checked.groupBy("topic", "magic_byte", "schema_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("decoded").cast("long")).alias("decodable"),
    )
