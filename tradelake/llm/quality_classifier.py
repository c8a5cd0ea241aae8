"""Quality classifier by attention-based multiple-instance learning.

Only whole documents are labelled, but a document can be good in one passage
and bad in another.  Every passage is encoded on its own; gated attention
weighs the passages, and the weighted sum of their codes is classified.  All
weights, those of the attention included, are learned from the document
labels.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.hashing import Words, keyed, occurrences, slices
from tradelake.llm.tables import map_arrow, read, stored

PASSAGE_WORDS = 64
WORD_BUCKETS = 128
# Labelled documents that the model is fitted on.
TRAINING_DOCUMENTS = 6_000
# The most passages of them in all, which bounds the memory for the fit.
TRAINING_PASSAGES = 200_000
THRESHOLD = 0.3
FOLDS = 5

# Byte classes whose shares describe a passage's look.
_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b".,;:", b"!?", b"|", b"#*$%&<>=@/\\_~^+", b"\n")
_CLASS = np.full(256, len(_CLASSES), np.int64)
for _number, _members in enumerate(_CLASSES):
    _CLASS[list(_members)] = _number
_CLASS[0x80:] = len(_CLASSES) + 1
_LOOKS = len(_CLASSES) + 2
FEATURES = WORD_BUCKETS + _LOOKS + 4


def passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of each passage of ``PASSAGE_WORDS`` words, and its row.  Every
    text has a passage; that of a text without words is all zero."""
    words = Words.of(column)
    rows = len(column)
    number = np.maximum(-(-words.count // PASSAGE_WORDS), 1)
    first = np.cumsum(number) - number
    place = np.arange(len(words.hash)) - np.repeat(np.cumsum(words.count) - words.count, words.count)
    owner = first[words.row] + place // PASSAGE_WORDS
    total = int(number.sum())
    size = np.bincount(owner, minlength=total)
    out = np.zeros((total, FEATURES), np.float32)
    known = np.maximum(size, 1)

    bucket = (words.hash >> np.uint64(40)).astype(np.int64) % WORD_BUCKETS
    counts = np.bincount(owner * WORD_BUCKETS + bucket, minlength=total * WORD_BUCKETS)
    out[:, :WORD_BUCKETS] = np.sqrt(counts.reshape(total, -1) / known[:, None])

    if len(owner):
        # A passage's bytes reach from its first word to the next passage's.
        head = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        tail = np.append(head[1:], len(owner)) - 1
        begin, end = words.start[head], words.end[tail]
        looks = _CLASS[words.data]
        for k in range(_LOOKS):
            sums = np.concatenate([[0], np.cumsum(looks == k, dtype=np.int64)])
            out[owner[head], WORD_BUCKETS + k] = (sums[end] - sums[begin]) / (end - begin)
        base = WORD_BUCKETS + _LOOKS
        out[owner[head], base] = np.log1p((end - begin) / known[owner[head]]) / 4
        _, new = occurrences(keyed(words.hash, owner))
        out[:, base + 1] = np.bincount(owner[new], minlength=total) / known
        follows = np.append(False, (words.hash[1:] == words.hash[:-1]) & (owner[1:] == owner[:-1]))
        out[:, base + 2] = np.bincount(owner[follows], minlength=total) / known
    out[:, -1] = size / PASSAGE_WORDS
    return out, np.repeat(np.arange(rows), number)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Passage encoder, gated attention over a document's passages, and a
    logistic output."""

    CODE, GATE = 24, 12

    def __init__(self, seed: int = 0):
        random = np.random.default_rng(seed)

        def weights(rows: int, columns: int) -> np.ndarray:
            return (random.standard_normal((rows, columns)) / np.sqrt(rows)).astype(np.float32)

        self.weights = {
            "encode": weights(FEATURES, self.CODE),
            "encode_bias": np.zeros(self.CODE, np.float32),
            "content": weights(self.CODE, self.GATE),
            "gate": weights(self.CODE, self.GATE),
            "attend": weights(self.GATE, 1)[:, 0],
            "out": weights(self.CODE, 1)[:, 0],
            "out_bias": np.zeros(1, np.float32),
        }

    def _forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        number = np.diff(np.append(starts, len(x)))
        code = np.tanh(x @ w["encode"] + w["encode_bias"])
        content, gate = np.tanh(code @ w["content"]), _sigmoid(code @ w["gate"])
        energy = (content * gate) @ w["attend"]
        share = np.exp(energy - np.repeat(np.maximum.reduceat(energy, starts), number))
        share /= np.repeat(np.add.reduceat(share, starts), number)
        pooled = np.add.reduceat(code * share[:, None], starts, axis=0)
        score = _sigmoid(pooled @ w["out"] + w["out_bias"])
        return {"number": number, "code": code, "content": content, "gate": gate, "share": share, "pooled": pooled, "score": score}

    def score(self, x: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Probability of label 1 for the documents whose passages begin at
        ``starts``."""
        return self._forward(x, starts)["score"].astype(np.float64)

    def _gradients(self, x: np.ndarray, starts: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self._forward(x, starts)
        error = (f["score"] - label) / len(label)
        to_pooled = np.repeat(error, f["number"])[:, None] * w["out"]
        to_share = (to_pooled * f["code"]).sum(axis=1)
        mean = np.repeat(np.add.reduceat(to_share * f["share"], starts), f["number"])
        to_energy = (f["share"] * (to_share - mean))[:, None]
        to_content = to_energy * w["attend"] * f["gate"] * (1 - f["content"] ** 2)
        to_gate = to_energy * w["attend"] * f["content"] * f["gate"] * (1 - f["gate"])
        to_code = to_pooled * f["share"][:, None] + to_content @ w["content"].T + to_gate @ w["gate"].T
        to_code *= 1 - f["code"] ** 2
        return {
            "encode": x.T @ to_code,
            "encode_bias": to_code.sum(axis=0),
            "content": f["code"].T @ to_content,
            "gate": f["code"].T @ to_gate,
            "attend": (to_energy * f["content"] * f["gate"]).sum(axis=0),
            "out": f["pooled"].T @ error,
            "out_bias": error.sum(keepdims=True),
        }

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, epochs: int = 40, batch: int = 128, rate: float = 5e-3) -> None:
        """Adam steps over shuffled batches of documents."""
        random = np.random.default_rng(1)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for _ in range(epochs):
            order = random.permutation(len(bags))
            for at in range(0, len(order), batch):
                chosen = order[at : at + batch]
                starts = np.cumsum([0, *(len(bags[k]) for k in chosen[:-1])])
                step += 1
                x = np.concatenate([bags[k] for k in chosen]).astype(np.float32)
                for k, g in self._gradients(x, starts, labels[chosen].astype(np.float32)).items():
                    g = g + 1e-4 * self.weights[k]
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.001 * (g * g - second[k])
                    scale = rate * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                    self.weights[k] -= scale * first[k] / (np.sqrt(second[k]) + 1e-8)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """One document in five takes no part in training, by its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        x, row = passages(part.column("text"))
        x = x.astype(np.float16)
        bounds = np.searchsorted(row, np.arange(part.num_rows + 1))
        bags = [x[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        columns = [part.column("place"), part.column("quality"), pa.array(np.diff(bounds)), pa.array(bags, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["place", "quality", "size", "bag"])


def train(
    documents: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS, most: int = TRAINING_PASSAGES
) -> AttentionModel:
    """Fit on the passages of at most ``limit`` labelled documents, chosen by a
    hash of their ids among those not held out, and of as many of these as have
    at most ``most`` passages together.  Without any, the model keeps its first
    weights."""
    place = F.xxhash64("doc_id").alias("place")
    chosen = (
        labels.where("quality is not null and doc_id is not null")
        .where(~held_out())
        .groupBy("doc_id", place)
        .agg(F.max("quality").cast("int").alias("quality"))
        .orderBy("place", "doc_id")
        .limit(limit)
    )
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("place", "quality", "text")
    bags = stored(map_arrow(sample, _bags, "place long, quality int, size long, bag binary"), "passages")
    sizes = bags.select("place", "size").toPandas().groupby("place")["size"].sum().cumsum()
    fitting = sizes.index[sizes <= most]
    model = AttentionModel()
    if len(fitting):
        found = bags.where(F.col("place") <= int(fitting[-1])).select("quality", "bag").toArrow()
        found = found.sort_by([("quality", "ascending"), ("bag", "ascending")])
        model.fit([np.frombuffer(x, np.float16).reshape(-1, FEATURES) for x in found["bag"].to_pylist()], found["quality"].to_numpy())
    return model


def scored(documents: DataFrame, model: AttentionModel) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1, higher for label 1) and
    ``predicted`` for every row.  A null text counts as empty; an empty text is
    scored like any other.  Only the text enters the score."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            x, row = passages(part.column("text"))
            starts = np.searchsorted(row, np.arange(part.num_rows))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(model.score(x, starts))], ["doc_id", "score"])

    inputs = documents.select("doc_id", "text")
    kind = inputs.schema["doc_id"].dataType.simpleString()
    return map_arrow(inputs, score, f"doc_id {kind}, score double").select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train on ``labels`` and score all ``documents``."""
    documents = read(spark, folder, "documents")
    return scored(documents, train(documents, read(spark, folder, "labels")))


def accepted(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier does not reject."""
    rejected = scored(documents, train(documents, labels)).where("predicted = 0").select("doc_id").distinct()
    return documents.join(rejected, "doc_id", "left_anti").select(documents.columns)
