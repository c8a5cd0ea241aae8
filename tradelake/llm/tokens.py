"""Token counts and ids by public tokenizer files, over Arrow batches.

Texts are taken in batches of about equal bytes.  Most tokenizers never join
characters across a single space between two words, so texts are cut at these
places, however long they are, and a batch's distinct pieces are encoded
together, most of them once a worker.  Pieces are told apart by 64-bit hashes.
Other tokenizers see whole texts.
"""

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.hashing import SLICE_BYTES, SPACE, hash_ranges, slices, text_bytes
from tradelake.llm.tables import map_arrow, read

TOKENIZER_FILE = "byte_bpe_50k.json"
MAX_TOKENS = 1024
BATCH_BYTES = SLICE_BYTES
# Pieces that a worker remembers, and the most tokens of one: at most 30 MB.
CACHE_PIECES = 1 << 17
CACHE_TOKENS = 32
# Pieces that are encoded as one text.
JOINED_PIECES = 64

# Stands for a space in the pieces of sentencepiece models.
SPACE_MARK = "\u2581"

# The pattern by which byte-level tokenizers split a text before merging.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Last bytes that white space outside ASCII has in UTF-8, and first ones.
_SPACE_ENDS = np.zeros(256, bool)
_SPACE_ENDS[[*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = True
_SPACE_BEGINS = np.zeros(256, bool)
_SPACE_BEGINS[[0xC2, 0xE1, 0xE2, 0xE3]] = True
_CONTROL_SPACE = SPACE.copy()
_CONTROL_SPACE[0x1C:0x20] = True


def default_tokenizer() -> str:
    """``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _byte_of() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies:
    printable ones for themselves, the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [x for x in range(256) if x not in plain]
    return {chr(x): x for x in plain} | {chr(0x100 + k): x for k, x in enumerate(others)}


def _fast_merges(parts: dict) -> Callable[[str], list[int]] | None:
    """The same merges run by tiktoken, which is several times faster, if ids
    follow the order of the merges, as it needs."""
    import tiktoken

    model, special = parts["model"], {x["content"] for x in parts["added_tokens"]}
    merges = [x if isinstance(x, str) else " ".join(x) for x in model["merges"]]
    if model.get("ignore_merges") or [model["vocab"].get(x.replace(" ", "")) for x in merges] != list(range(256, 256 + len(merges))):
        return None
    byte_of = _byte_of()
    ranks = {bytes(map(byte_of.__getitem__, k)): v for k, v in model["vocab"].items() if k not in special}
    return tiktoken.Encoding("merges", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def _pieces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pieces of all texts start: at each text, and at each single
    space between characters that are no white space."""
    at = np.flatnonzero(data[1:-1] == 0x20) + 1
    before, after = data[at - 1], data[at + 1]
    # 0xC3 begins letters only.
    odd = _SPACE_ENDS[before] & (data[np.maximum(at - 2, 0)] != 0xC3)
    at = at[~(_CONTROL_SPACE[before] | _CONTROL_SPACE[after] | odd | _SPACE_BEGINS[after])]
    start = np.sort(np.concatenate([at, offsets[:-1][offsets[:-1] < offsets[1:]]]))
    return start[np.append(True, start[1:] != start[:-1])] if len(start) else start


def spread_out(pool: np.ndarray, size: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges of a pool, given by their sizes, one after another in the order
    of their numbers ``which``, and the offsets of each."""
    place, number = np.cumsum(size) - size, size[which]
    ends = np.append(0, np.cumsum(number))
    return pool[np.repeat(place[which] - ends[:-1], number) + np.arange(ends[-1])], ends


class Pieces:
    """The distinct pieces of a text column: their hashes as ``keys``, which of
    them stand in the texts one after another, and the ``bounds`` of each text
    in these.  ``inner`` ones lie between two places where a text was cut."""

    def __init__(self, column: pa.Array):
        self.data, offsets = text_bytes(column)
        start = _pieces(self.data, offsets)
        end = np.append(start[1:], len(self.data))
        distinct, first, self.which = np.unique(hash_ranges(self.data, start, end), return_index=True, return_inverse=True)
        self.keys, self.start, self.end = distinct, start[first], end[first]
        self.bounds = np.searchsorted(start, offsets)
        outer = np.zeros(len(start) + 1, bool)
        outer[self.bounds] = True
        self.inner = ~(outer[:-1] | outer[1:])[first]

    def texts(self, numbers: list[int]) -> list[str]:
        raw = self.data.tobytes()
        return [raw[a:b].decode() for a, b in zip(self.start[numbers].tolist(), self.end[numbers].tolist())]

    def chosen(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Some pieces, inner ones first: their numbers, their bytes one after
        another, and the offsets of each in these."""
        numbers = numbers[np.argsort(~self.inner[numbers], kind="stable")]
        size = self.end[numbers] - self.start[numbers]
        ends = np.append(0, np.cumsum(size))
        return numbers, self.data[np.repeat(self.start[numbers] - ends[:-1], size) + np.arange(ends[-1])], ends


def _merges_within_words(model) -> bool:
    """Whether a sentencepiece model merges the text as it is, and has no
    piece with a space after another character."""
    from sentencepiece import sentencepiece_model_pb2

    parts = sentencepiece_model_pb2.ModelProto.FromString(model.serialized_model_proto())
    how = parts.normalizer_spec
    return (
        parts.trainer_spec.model_type == parts.trainer_spec.BPE
        and not how.precompiled_charsmap
        and how.add_dummy_prefix
        and how.escape_whitespaces
        and not how.remove_extra_whitespaces
        and not any(x.type == x.USER_DEFINED or SPACE_MARK in x.piece.lstrip(SPACE_MARK) for x in parts.pieces)
    )


class Encoder:
    """Token ids of texts, without begin, end or padding tokens and without
    truncation.  With ``plain`` the strings of special tokens are ordinary text.
    """

    def __init__(self, path: str, plain: bool = False):
        self.known: dict[int, bytes] = {}
        self.by_piece, self.adds_space, self.special, self.fast = False, False, (), None
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.library = lambda texts: model.encode(texts, num_threads=1)
            self.vocabulary = [
                bytes([int(x[3:-1], 16)]) if model.is_byte(k) else x.replace(SPACE_MARK, " ").encode()
                for k, x in enumerate(map(model.id_to_piece, range(model.get_piece_size())))
            ]
            self.by_piece = self.adds_space = _merges_within_words(model)
            return
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        model = Tokenizer.from_file(path)
        model.encode_special_tokens = plain
        model.no_truncation()
        model.no_padding()
        self.library = lambda texts: [x.ids for x in model.encode_batch_fast(texts, add_special_tokens=False)]
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        splitter = parts.get("pre_tokenizer") or {}
        # Cutting is safe if white space belongs to the next word and nothing looks across it.
        self.by_piece = (
            parts.get("normalizer") is None
            and splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True)
            and not splitter.get("add_prefix_space")
            and not any(re.search(r"\s", x["content"]) or x["lstrip"] or x["rstrip"] or x["single_word"] for x in parts["added_tokens"])
        )
        if self.by_piece:
            special = {x["content"] for x in parts["added_tokens"]}
            self.special = () if plain else tuple(special)
            self.fast = _fast_merges(parts)
            if self.fast and not self.special:
                self.library = None  # no text needs it, and it takes much memory
            byte_of = _byte_of()
            self.vocabulary = [b""] * model.get_vocab_size()
            for token, k in model.get_vocab().items():
                self.vocabulary[k] = token.encode() if token in special else bytes(map(byte_of.__getitem__, token))

    @cached_property
    def sizes(self) -> np.ndarray:
        """Bytes of every token."""
        return np.fromiter(map(len, self.vocabulary), np.int64, len(self.vocabulary))

    def _encode(self, texts: list[str]) -> list[bytes]:
        if self.adds_space:
            found = self.library([x[1:] for x in texts])
        elif self.fast is None:
            found = self.library(texts)
        elif not self.special:
            found = map(self.fast, texts)
        else:
            # Only the file's own library knows its special tokens.
            found = [self.library([x])[0] if any(map(x.__contains__, self.special)) else self.fast(x) for x in texts]
        return [array("I", ids).tobytes() for ids in found]

    def ids(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a column's texts one after another, and the offsets of
        each text in them."""
        if not self.by_piece:
            found = self._encode(column.fill_null("").to_pylist())
            ends = np.cumsum([0, *map(len, found)]) // 4
            return np.frombuffer(b"".join(found), np.uint32), ends
        if self.adds_space:  # before every text, so that all pieces begin with one
            column = pc.binary_join_element_wise("", column.fill_null(""), " ")
        return self.ids_of_pieces(Pieces(column))

    def ids_of_pieces(self, pieces: "Pieces") -> tuple[np.ndarray, np.ndarray]:
        """The same for texts that are cut already; those of a sentencepiece
        model begin with one more space."""
        keys, known = pieces.keys.tolist(), self.known
        new = [k for k, key in enumerate(keys) if key not in known]
        found = self._encode(pieces.texts(new))
        known.update(zip(map(keys.__getitem__, new), found))
        pool = list(map(known.__getitem__, keys))
        for k, ids in zip(new, found):
            if len(ids) > 4 * CACHE_TOKENS:
                del known[keys[k]]
        if len(known) > CACHE_PIECES:
            for key in list(islice(known, len(known) // 2)):
                del known[key]
        size = np.fromiter(map(len, pool), np.int64, len(pool)) // 4
        ids, ends = spread_out(np.frombuffer(b"".join(pool), np.uint32), size, pieces.which)
        return ids, ends[pieces.bounds]

    def ids_in_turn(self, data: np.ndarray, ends: np.ndarray, inner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for distinct pieces, given by their bytes and offsets with
        the inner ones first.  These can be cut apart again wherever they meet,
        so they are encoded as a few long texts, and tokens are dealt back to
        the pieces by their bytes."""
        raw, count = data.tobytes(), int(inner.sum())
        alone = list(range(count, len(ends)))
        cuts = ends[[*range(0, count, JOINED_PIECES), *alone]].tolist()
        found = self._encode([raw[a:b].decode() for a, b in zip(cuts, cuts[1:])])
        ids = np.frombuffer(b"".join(found), np.uint32)
        reached = np.append(0, np.cumsum(self.sizes[ids]))
        bounds = np.searchsorted(reached, ends)
        if reached[-1] == ends[-1] and np.array_equal(reached[bounds], ends):
            return ids, bounds
        # Some tokens stand for other bytes than the text's.
        found = self._encode([raw[a:b].decode() for a, b in zip(ends.tolist(), ends[1:].tolist())])
        return np.frombuffer(b"".join(found), np.uint32), np.cumsum([0, *map(len, found)]) // 4


@lru_cache(maxsize=2)
def encoder(path: str, plain: bool = False) -> Encoder:
    """The worker's encoder for a file."""
    return Encoder(path, plain)


def token_counts(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` for every row; only lengths
    leave the workers.  A null text is empty and has neither bytes nor tokens.
    """
    path = tokenizer or default_tokenizer()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = encoder(path)
        for part in slices(batches, "text", BATCH_BYTES):
            texts = part.column("text")
            sizes, counts = np.diff(text_bytes(texts)[1]), np.diff(library.ids(texts)[1])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes), pa.array(counts)], ["doc_id", "n_bytes", "n_tokens"]
            )

    inputs = documents.select("doc_id", "text")
    kind = inputs.schema["doc_id"].dataType.simpleString()
    return map_arrow(inputs, count, f"doc_id {kind}, n_bytes long, n_tokens long")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens of all ``documents`` and flag those over a model's
    context."""
    counts = token_counts(read(spark, folder, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)
