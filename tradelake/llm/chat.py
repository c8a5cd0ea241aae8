"""Chat formatting from event logs.

A chat service logs what happens, not what was said in the end: replies arrive
as streamed deltas, messages are edited, replies are generated again.  The log
is partitioned by conversation and message, sorted by sequence number and
folded into final messages, which are then rendered for training.
"""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.tables import map_arrow

TURN, END = "<turn>", "</turn>\n"
# Stands for a null sequence number.
EARLIEST = -(1 << 63)


def final_messages(events: DataFrame) -> DataFrame:
    """``conv_id``, ``message``, ``first`` (its place), ``role`` and ``text`` of
    every message after all events.

    An event has ``conv_id``, ``message``, ``seq``, ``kind``, ``role`` and
    ``text``.  A ``delta`` is added to its message, an ``edit`` replaces it, and
    ``regenerate`` empties it for the deltas that follow.  An event that was
    logged twice counts once; a null text is empty; a message keeps the last
    role that is not null, or none.  Events with a null ``seq`` come before all
    others, among themselves in the order of kind and text.
    """
    events = events.withColumn("seq", F.coalesce("seq", F.lit(EARLIEST)))
    restarts = F.max(F.when(F.col("kind").isin("edit", "regenerate"), F.col("seq")))
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"))
    folded = events.groupBy("conv_id", "message").agg(
        F.min("seq").alias("first"),
        F.coalesce(restarts, F.min("seq")).alias("since"),
        F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role"),
        F.sort_array(F.collect_set(event)).alias("events"),
    )
    text = F.expr("array_join(transform(filter(events, e -> e.seq >= since and e.kind <> 'regenerate'), e -> e.text), '')")
    return folded.select("conv_id", "message", "first", "role", text.alias("text"))


def rendered(messages: DataFrame) -> DataFrame:
    """One part of the formatted conversation for each message: its text, and
    the range of characters that training learns from, which is the text of
    assistant messages and empty otherwise.

    The parts of a conversation in order (``first``, ``message``) are the
    formatted text, however long it is.  In roles and texts every ``<``, ``[``
    and backslash gets a backslash before it, so no control string of this or
    another template can come from them; taking it away gives back the text.
    """
    role = F.regexp_replace(F.coalesce("role", F.lit("")), r"([\\<\[\n])", r"\\$1")
    text = F.regexp_replace("text", r"([\\<\[])", r"\\$1")
    head = F.concat(F.lit(TURN), role, F.lit("\n"))
    learned = F.when(F.col("role") == "assistant", F.length(text)).otherwise(0)
    return messages.select(
        "conv_id",
        "first",
        "message",
        F.concat(head, text, F.lit(END)).alias("formatted"),
        F.length(head).alias("loss_start"),
        (F.length(head) + learned).alias("loss_end"),
    )


def _plain(text: str) -> str:
    if "\\" not in text:
        return text
    first, *rest = text.split("\\\\")
    return "\\".join(x.replace("\\", "") for x in (first, *rest))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    turns, loss = hashlib.sha256(), hashlib.sha256()
    current, started, counts = None, False, [0, 0, 0]

    def close() -> pa.RecordBatch:
        row = [current, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2]]
        return pa.RecordBatch.from_arrays(
            [pa.array([x], pa.string() if isinstance(x, str) else pa.int64()) for x in row], names
        )

    for batch in batches:
        for conv, part, start, end in zip(*(batch.column(k).to_pylist() for k in ("conv_id", "formatted", "loss_start", "loss_end"))):
            if started and conv != current:
                yield close()
                turns, loss, counts = hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
            current, started = conv, True
            body = part[len(TURN) : -len(END)]
            cut = body.find("\n")
            while cut and (cut - len(body[:cut].rstrip("\\"))) % 2:
                cut = body.find("\n", cut + 1)
            turns.update(f"{_plain(body[:cut])}\n{_plain(body[cut + 1 :])}\n".encode())
            learned = _plain(part[start:end])
            loss.update(learned.encode())
            counts = [counts[0] + 1, counts[1] + len(learned), counts[2] + len(part)]
    if started:
        yield close()


def digests(parts: DataFrame) -> DataFrame:
    """Read formatted conversations back: number of turns, and lengths and
    digests of all turns and of what training learns from.

    A digest needs a conversation's parts in order, so one task reads them,
    but one after another: it never holds a conversation.
    """
    ordered = parts.repartition("conv_id").sortWithinPartitions("conv_id", "first", "message")
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return map_arrow(ordered.select("conv_id", "formatted", "loss_start", "loss_end"), _read, schema)
