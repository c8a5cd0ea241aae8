"""The trade record contract of a landed JSON frame, as column expressions.

A frame is ``{"stream": "<lower symbol>@aggTrade", "data": {...}}``.  Parsing
goes through Spark's Variant type, which keeps JSON keys case-sensitive
(``m`` and ``M`` are different keys) and keeps each value's JSON type, so the
contract can tell the integer ``5`` from the text ``"5"``, ``5.0`` or ``5e0``.
"""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON keys of the trade payload and the JSON type each must have, in record
# order: symbol, agg trade id, price, quantity, first and last fill id, trade
# time, buyer-is-maker.
TRADE_KEYS = (
    ("s", "STRING"),
    ("a", "BIGINT"),
    ("p", "STRING"),
    ("q", "STRING"),
    ("f", "BIGINT"),
    ("l", "BIGINT"),
    ("T", "BIGINT"),
    ("m", "BOOLEAN"),
)
# Record field fed by each payload key.
KEY_FIELDS = (
    ("s", "symbol", "string"),
    ("a", "agg_trade_id", "bigint"),
    ("p", "price", "string"),
    ("q", "quantity", "string"),
    ("f", "first_trade_id", "bigint"),
    ("l", "last_trade_id", "bigint"),
    ("T", "trade_time", "bigint"),
    ("m", "is_buyer_maker", "boolean"),
)
STREAM_SUFFIX = "@aggTrade"

# Reject reasons, in the order they are checked.
MALFORMED = "malformed"
NOT_SUBSCRIBED = "not_subscribed"
NO_DATA = "no_data"
MISSING_FIELD = "missing_field"
WRONG_TYPE = "wrong_type"

# JSON string literals, escapes included, matched without backtracking.
_JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# Text without brackets outside its string literals.
_NO_BRACKETS = rf'[^"\[\]{{}}]*+(?:{_JSON_STRING}[^"\[\]{{}}]*+)*+'
# An object whose values are plain or objects of plain values, as frames are.
_SHALLOW_OBJECT = rf"\A[ \t\n\r]*+\{{{_NO_BRACKETS}(?:\{{{_NO_BRACKETS}\}}{_NO_BRACKETS})*+\}}[ \t\n\r]*+\z"
# The next number outside string literals, after anything else.
_NUMBER_AFTER_OTHERS = rf'\G((?:[^"0-9-]++|{_JSON_STRING})*+)(-?[0-9][0-9.eE+-]*+)'
# Rounds of pair removal tried before walking the brackets one by one.
_PAIR_ROUNDS = 4
# JSON white space: space, tab, line feed and carriage return.
_JSON_SPACE = " \t\n\r"


def json_trim(text) -> Column:
    """Text without the JSON white space around it."""
    text = F.col(text) if isinstance(text, str) else text
    return F.expr(f"trim(BOTH '{_JSON_SPACE}' FROM {_sql(text)})")


def _sql(c: Column) -> str:
    # Column to SQL text for use inside F.expr; only used on plain columns.
    return c._jc.toString()


def parsed_frame(value: str = "value") -> Column:
    """The frame as a Variant, or null when it does not start with JSON."""
    return F.try_parse_json(F.col(value))


def single_json_value(value: str = "value") -> Column:
    """True when nothing but white space follows the first JSON value.

    The Variant parser accepts a valid prefix and ignores what follows it, so
    the text is checked separately: with string literals blanked out, the
    brackets must close exactly once, never go below zero, and the text must
    end with the closing bracket.
    """
    skeleton = F.regexp_replace(json_trim(F.col(value)), _JSON_STRING, '""')
    brackets = F.regexp_replace(skeleton, r"[^\[\]{}]", "")

    def step(acc, ch):
        depth = acc["depth"] + F.when(ch.isin("{", "["), 1).when(ch.isin("}", "]"), -1).otherwise(0)
        return F.struct(
            depth.alias("depth"),
            (acc["closes"] + F.when((depth == 0) & ch.isin("}", "]"), 1).otherwise(0)).alias("closes"),
            F.least(acc["lowest"], depth).alias("lowest"),
        )

    start = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("closes"), F.lit(0).alias("lowest"))
    closes_once = F.aggregate(
        F.split(brackets, ""),
        start,
        step,
        lambda acc: (acc["closes"] == 1) & (acc["depth"] == 0) & (acc["lowest"] >= 0),
    )
    # Fast path: the brackets inside the outer pair reduce to nothing by a
    # few rounds of removing adjacent pairs, which proves them balanced; the
    # character walk only runs for the rest (deep nesting or bad text).
    inner = F.substring(brackets, F.lit(2), F.length(brackets) - 2)
    for _ in range(_PAIR_ROUNDS):
        inner = F.regexp_replace(inner, r"\{\}|\[\]", "")
    balanced_inside = (F.length(brackets) >= 2) & (inner == "")
    ends_with_bracket = F.substring(skeleton, -1, 1).isin("}", "]")
    walked = ends_with_bracket & F.when(balanced_inside, F.lit(True)).otherwise(closes_once)
    # Nearly all frames are shallow objects, which one look at the text proves.
    return F.when(F.col(value).rlike(_SHALLOW_OBJECT), F.lit(True)).otherwise(walked)


def variant_type(v: Column, path: str) -> Column:
    """JSON type name at ``path``: STRING, BIGINT, BOOLEAN, OBJECT<...>, VOID
    for a JSON null, or null when the key is absent."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def checked_fields(v: Column) -> Column:
    """The payload's trade fields as Variants, read in one pass over the frame.
    Null when the frame is no object; its ``data`` is null when that is none."""
    return F.try_variant_get(v, "$", f"struct<data: struct<{', '.join(f'{key}: variant' for key, _ in TRADE_KEYS)}>>")


def content_fault(fields: Column, single: Column) -> Column:
    """First rule that a frame breaks by its text alone, or null.

    ``fields`` are its ``checked_fields`` and ``single`` tells that it is the
    only value in the text.
    """
    data = fields["data"]
    types = [(F.schema_of_variant(data[key]), expected) for key, expected in TRADE_KEYS]
    right = reduce(and_, [t == expected for t, expected in types])
    missing = reduce(or_, [t.isNull() | (t == "VOID") for t, _ in types])
    return (
        F.when(fields.isNull() | ~F.coalesce(single, F.lit(False)), F.lit(MALFORMED))
        .when(right, F.lit(None))
        .when(data.isNull(), F.lit(NO_DATA))
        .when(missing, F.lit(MISSING_FIELD))
        .otherwise(F.lit(WRONG_TYPE))
    )


def reject_reason(fault: Column, subscribed: Column) -> Column:
    """First broken rule of the contract, or null for an accepted frame.

    ``fault`` is the frame's ``content_fault`` and ``subscribed`` tells that its
    stream is a configured one.
    """
    unwanted = ~F.coalesce(subscribed, F.lit(False)) & ~fault.eqNullSafe(F.lit(MALFORMED))
    return F.when(unwanted, F.lit(NOT_SUBSCRIBED)).otherwise(fault)


def stream_name(v: Column) -> Column:
    """Top-level ``stream`` when it is a JSON string, else null."""
    return F.when(variant_type(v, "$.stream") == "STRING", F.variant_get(v, "$.stream", "string"))


def payload_symbol(v: Column) -> Column:
    """``data.s`` when it is a JSON string, else null."""
    return F.when(variant_type(v, "$.data.s") == "STRING", F.variant_get(v, "$.data.s", "string"))


def stream_of_symbol(symbol) -> Column:
    """The stream name a symbol is subscribed under."""
    symbol = F.col(symbol) if isinstance(symbol, str) else symbol
    return F.concat(F.lower(symbol), F.lit(STREAM_SUFFIX))


def trade_fields(v: Column) -> list:
    """The eight payload fields of an accepted frame as typed columns."""
    # try_variant_get: a filter pushed below the contract check must not fail
    # on a rejected frame's value; on accepted frames it equals variant_get.
    return [F.try_variant_get(v, f"$.data.{key}", dtype).alias(name) for key, name, dtype in KEY_FIELDS]


def lenient_trade(value: str, v: Column, ingestion_time: str) -> Column:
    """The trade record of a complete frame that may quote its integers and
    spell price and quantity as numbers, or null if it has other faults.
    Numbers become text exactly as the frame spells them."""
    # Parsing would respell numbers, so all of them are put in quotes first.
    quoted = F.regexp_replace(F.col(value), _NUMBER_AFTER_OTHERS, '$1"$2"')
    spelled = F.from_json(quoted, "data struct<p: string, q: string>")["data"]
    fields, valid = [], F.lit(True)
    for key, name, dtype in KEY_FIELDS:
        path = f"$.data.{key}"
        found = variant_type(v, path)
        if dtype == "bigint":
            text = F.when(found.isin("BIGINT", "STRING"), F.try_variant_get(v, path, "string"))
            field = F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))
        elif key in ("p", "q"):
            field = F.when((found == "STRING") | (found == "BIGINT") | found.rlike("^(DECIMAL|DOUBLE|FLOAT)"), spelled[key])
        else:
            field = F.when(found == dtype.upper(), F.try_variant_get(v, path, dtype))
        fields.append(field.alias(name))
        valid = valid & field.isNotNull()
    return F.when(valid, F.struct(*fields, F.col(ingestion_time).alias("ingestion_time")))
