"""Hard negatives for contrastive training, by search in packed R-trees.

All rows are packed into R-trees of one label each: sorted and tiled along one
coordinate after another, so rows of a leaf lie near each other.  The bounding
box of a leaf or node gives an interval for each coordinate's part of the inner
product with an anchor, and their sum bounds the scores inside.  A queue takes
the box with the highest possible score first and leaves out those outside all
wanted score windows or strictly below the worst result so far.

Anchors are taken in blocks of bounded size; each block is sent to all trees.
"""

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.llm.tables import map_arrow, stored

POSITIVES, NEGATIVES = 5, 10
# A negative's score as percent of the positive's.
LEAST_PERCENT, MOST_PERCENT = 30, 90
TREE_ROWS, LEAF_ROWS, NODE_LEAVES = 1 << 14, 64, 16
# Leaves whose rows are scored at once.
LEAVES_AT_ONCE = 8
BLOCK_ANCHORS = 1 << 14
# Components are rounded down to multiples of 1 / STEPS, so scores are whole numbers.
STEPS = 256


def tiled(vectors: np.ndarray, rows: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Row numbers in leaf order: sort along an axis, cut into slabs, and tile
    each along the others."""
    leaves = -(-len(rows) // LEAF_ROWS)
    if leaves <= 1 or not len(axes):
        return rows
    slab = -(-leaves // int(np.ceil(leaves ** (1 / len(axes))))) * LEAF_ROWS
    rows = rows[np.argsort(vectors[rows, axes[0]], kind="stable")]
    return np.concatenate([tiled(vectors, rows[k : k + slab], axes[1:]) for k in range(0, len(rows), slab)])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trees of rows that come sorted by label."""
    names = ["label", "ids", "vectors"]

    def tree(label: int, ids: list[np.ndarray], vectors: list[np.ndarray]) -> pa.RecordBatch:
        ids, vectors = np.concatenate(ids), np.concatenate(vectors)
        order = tiled(vectors, np.arange(len(ids)), np.argsort(-vectors.std(axis=0, dtype=np.float64), kind="stable"))
        columns = [pa.array([label]), pa.array([ids[order].tobytes()]), pa.array([vectors[order].tobytes()])]
        return pa.RecordBatch.from_arrays(columns, names)

    held_label, ids, vectors = None, [], []
    for batch in batches:
        labels = batch.column("label").to_numpy()
        found = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
        at = 0
        while at < batch.num_rows:
            if ids and (labels[at] != held_label or sum(map(len, ids)) == TREE_ROWS):
                yield tree(held_label, ids, vectors)
                ids, vectors = [], []
            held_label = labels[at]
            end = min(int(np.searchsorted(labels, held_label, side="right")), at + TREE_ROWS - sum(map(len, ids)))
            ids.append(batch.column("vec_id").to_numpy()[at:end])
            vectors.append(found[at:end])
            at = end
    if ids:
        yield tree(held_label, ids, vectors)


def packed_trees(vectors: DataFrame) -> DataFrame:
    """One row a tree: its label, and ids and vectors in leaf order."""
    place = ["label", F.element_at("vector", 1), "vec_id"]
    ordered = vectors.repartitionByRange(*place).sortWithinPartitions(*place)
    return map_arrow(ordered, _pack, "label int, ids binary, vectors binary")


class Tree:
    """A packed tree with its bounding boxes."""

    def __init__(self, ids: bytes, vectors: bytes):
        self.ids = np.frombuffer(ids, np.int64)
        self.vectors = np.frombuffer(vectors, np.float32).reshape(len(self.ids), -1).astype(np.float64)
        leaf = np.arange(0, len(self.ids), LEAF_ROWS)
        self.boxes = [(np.minimum.reduceat(self.vectors, leaf), np.maximum.reduceat(self.vectors, leaf))]
        node = np.arange(0, len(leaf), NODE_LEAVES)
        low, high = self.boxes[0]
        self.boxes.append((np.minimum.reduceat(low, node), np.maximum.reduceat(high, node)))

    def bounds(self, anchors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Least and highest possible score of each anchor in each leaf, and
        in each node."""
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return [(up @ low.T + down @ high.T, up @ high.T + down @ low.T) for low, high in self.boxes]


class Results:
    """The best rows of each slot, a score window of one anchor: higher scores
    first, ties by smaller id."""

    def __init__(self, low: np.ndarray, high: np.ndarray, size: int):
        self.low, self.high = low, high
        self.score = np.full((len(low), size), -np.inf)
        self.id = np.zeros((len(low), size), np.int64)

    def add(self, slot: int, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= max(self.low[slot], self.score[slot, -1])) & (scores <= self.high[slot])
        if fits.any():
            scores, ids = np.append(self.score[slot], scores[fits]), np.append(self.id[slot], ids[fits])
            best = np.lexsort((ids, -scores))[: self.score.shape[1]]
            self.score[slot], self.id[slot] = scores[best], ids[best]


def search(tree: Tree, anchor: np.ndarray, own: int, bounds: list[tuple], slots: range, found: Results) -> None:
    """Bring an anchor's slots up to date with a tree's rows, but the anchor's
    own.  ``bounds`` are those of the anchor's scores in leaves and nodes."""
    some = slice(slots.start, slots.stop)
    low, high = found.low[some], found.high[some]
    wanted = [((upper[:, None] >= low) & (lower[:, None] <= high)).any(axis=1) for lower, upper in bounds]
    leaf_upper, node_upper = bounds[0][1], bounds[1][1]
    queue = [(-node_upper[k], -1, k) for k in np.flatnonzero(wanted[1]).tolist()]
    heapq.heapify(queue)
    while queue:
        least = np.maximum(low, found.score[some, -1]).min()
        leaves = []
        while queue and len(leaves) < LEAVES_AT_ONCE and -queue[0][0] >= least:
            _, leaf, node = heapq.heappop(queue)
            if leaf >= 0:
                leaves.append(leaf)
                continue
            for k in range(node * NODE_LEAVES, min((node + 1) * NODE_LEAVES, len(leaf_upper))):
                if wanted[0][k] and leaf_upper[k] >= least:
                    heapq.heappush(queue, (-leaf_upper[k], k, node))
        if not leaves:
            return
        rows = (np.array(leaves)[:, None] * LEAF_ROWS + np.arange(LEAF_ROWS)).ravel()
        rows = rows[rows < len(tree.ids)]
        scores, ids = tree.vectors[rows] @ anchor, tree.ids[rows]
        other = ids != own
        for slot in slots:
            found.add(slot, scores[other], ids[other])


def _searched(trees: DataFrame, anchors: pd.DataFrame, slots: pd.DataFrame, size: int, same_label: bool) -> DataFrame:
    """``slot``, ``score`` and ``id`` of the best rows of each slot (``anchor``
    as a row number, ascending, ``low``, ``high``) of each task."""
    vectors = np.stack(anchors["vector"].to_numpy()).astype(np.float64)
    own, labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    low, high = slots["low"].to_numpy(), slots["high"].to_numpy()
    first = np.searchsorted(slots["anchor"].to_numpy(), np.arange(len(anchors) + 1)).tolist()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Results(low, high, size)
        for batch in batches:
            for row in range(batch.num_rows):
                label, ids, packed = (x[row].as_py() for x in batch.columns)
                tree = Tree(ids, packed)
                chosen = np.flatnonzero((labels == label) == same_label)
                for at in range(0, len(chosen), 1_024):
                    some = chosen[at : at + 1_024]
                    bounds = tree.bounds(vectors[some])
                    for k, n in enumerate(some.tolist()):
                        here = [(lower[k], upper[k]) for lower, upper in bounds]
                        search(tree, vectors[n], own[n], here, range(first[n], first[n + 1]), found)
        slot, place = np.nonzero(found.score > -np.inf)
        columns = [slot, found.score[slot, place].astype(np.int64), found.id[slot, place]]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["slot", "score", "id"])

    best = Window.partitionBy("slot").orderBy(F.desc("score"), "id")
    ranked = map_arrow(trees, find, "slot long, score long, id long").withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= size)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with a label and a vector of finite components only."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & finite)


def hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels
    whose score is 30 to 90 % of the positive's.

    ``vectors`` has ``vec_id``, ``label`` and ``vector``, all of one length;
    ``is_anchor`` is an SQL condition on ``vec_id``.  A score is the inner
    product with the anchor, in steps; equal ones are taken by smaller id.
    An anchor's positives are the best other rows of its label.  Rows with a
    null, or a component that is null or not finite, take no part.  Anchors
    without positives, and positives without such rows, give none.
    """
    spark = vectors.sparkSession
    steps = F.transform("vector", lambda x: F.floor(STEPS * x.cast("double")).cast("float"))
    kept = usable(vectors).select(F.col("vec_id").cast("long"), F.col("label").cast("int"), steps.alias("vector"))
    trees = stored(packed_trees(kept), "trees")
    chosen = kept.where(is_anchor)
    blocks = -(-chosen.count() // BLOCK_ANCHORS)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    results = [spark.createDataFrame([], schema)]
    for block in range(blocks):
        anchors = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toPandas()
        if not len(anchors):
            continue
        whole = pd.DataFrame({"anchor": np.arange(len(anchors)), "low": -np.inf, "high": np.inf})
        near = _searched(trees, anchors, whole, positives, True).orderBy("slot", "rank").toPandas()
        score = near["score"].to_numpy(np.int64)
        windows = pd.DataFrame({"anchor": near["slot"], "low": -(-LEAST_PERCENT * score // 100), "high": MOST_PERCENT * score // 100})
        found = _searched(trees, anchors, windows, negatives, False)
        pairs = pd.DataFrame({"slot": np.arange(len(near)), "anchor_id": anchors["vec_id"].to_numpy()[near["slot"]], "positive_id": near["id"], "positive_score": score})
        # At most as many pairs as a block of anchors has positives.
        named = found.join(F.broadcast(spark.createDataFrame(pairs, "slot long, anchor_id long, positive_id long, positive_score long")), "slot")
        named = named.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
        results.append(stored(named, "negatives"))
    return reduce(DataFrame.unionByName, results)
