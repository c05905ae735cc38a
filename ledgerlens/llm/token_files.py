"""Documents as token ids in blocks, with a minimal perfect hash index from document ids to offsets.

Format: a Parquet table with one row per block of consecutive documents.

* ``part, block``: order of the blocks; ``first_id, last_id``: their id range, by which readers skip row groups
* ``payload``: ids of all documents as little-endian unsigned 32-bit integers, each document closed by ``END``
* ``ids, lengths``: id and token count of each document, in order
* ``seeds``: one seed for each bucket of the hash function; ``fingerprints, extents``: for each slot 32 bits of
  its key's hash, and where its document starts and ends in the payload

A key's bucket gives a seed, and seed and key give its slot: three array reads,
whatever the size of a block.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.llm.shingles import mix
from ledgerlens.llm.staging import small_batches

END = 0
BLOCK_TOKENS = 1 << 21
BLOCK_DOCS = 1 << 14
PIECES = 1 << 17
KEYS_PER_BUCKET = 4
SCHEMA = ("part int, block int, first_id long, last_id long, n_docs int, n_tokens long, payload binary, "
          "ids array<long>, lengths array<int>, seeds binary, fingerprints binary, extents binary")


@lru_cache(1)
def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


#: The byte-level alphabet's character for each byte: printable ones stand for themselves, the others follow at 256.
_PLAIN = {*range(33, 127), *range(161, 173), *range(174, 256)}
_OTHERS = [b for b in range(256) if b not in _PLAIN]
ALPHABET = "".join(chr(b if b in _PLAIN else 256 + _OTHERS.index(b)) for b in range(256))


@lru_cache(1)
def _is_plain(definition: str) -> bool:
    """Whether only the byte-level pre-tokenizer comes before the BPE model, and no added token is a word or gets cut."""
    steps = json.loads(definition)
    before, added = steps.get("pre_tokenizer") or {}, [t["content"] for t in steps.get("added_tokens", ())]
    return (steps["model"].get("type") == "BPE" and not steps.get("normalizer") and before.get("type") == "ByteLevel"
            and not before.get("add_prefix_space", True) and before.get("use_regex", True)
            and not any(t.strip().isalpha() or Encoder.PARTS.search(f"a{t}") for t in added))


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder(dict):
    """A byte-level BPE tokenizer that encodes a piece of text once while it is remembered.

    Its pre-tokenizer always separates at a blank before a printing character, so
    texts are cut there and the pieces' ids joined.  A new piece is cut further
    where a word meets a mark or a line ends, and a part that is one word goes
    straight to the BPE model where that gives the same ids.  Pieces not met again while ``PIECES`` others were are
    forgotten.  Each task has an encoder of its own, so that reused workers
    keep only the tokenizer.
    """

    CUT = re.compile(r"(?= \S)")
    # A run of white space is cut from what follows only if it is a single line end: a longer one is split by what follows.
    PARTS = re.compile(r"(?<=[A-Za-z])(?=[\n,.:;!?])|(?<=[,.:;!?])(?=\n)|(?<=[A-Za-z,.:;!?]\n)(?=[A-Za-z])")

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer, self.older = _tokenizer(definition), {}
        self.model, self.plain = self.tokenizer.model, _is_plain(definition)

    def _ids(self, piece: str) -> bytes:
        if self.plain:
            word = piece[1:] if piece[:1] == " " else piece
            if word.isalpha() and (word.isascii() or max(word) < "\u0100"):
                letters = piece.encode().decode("latin-1").translate(ALPHABET)
                return _packed([t.id for t in self.model.tokenize(letters)])
            parts = self.PARTS.split(piece)
            if len(parts) > 1:
                return b"".join(map(self.__getitem__, parts))
        return _packed(self.tokenizer.encode(piece, add_special_tokens=False).ids)

    def __missing__(self, piece: str) -> bytes:
        known = self.older.get(piece)
        self[piece] = known = self._ids(piece) if known is None else known
        return known

    def __call__(self, text: str) -> bytes:
        out = b"".join(map(self.__getitem__, self.CUT.split(text)))
        if len(self) > PIECES:
            self.older = dict(self)
            self.clear()
        return out


def perfect_hash(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seeds of the buckets, and the slot of each of the distinct ``keys``: 0 to n - 1, each once."""
    n, slots = len(keys), np.empty(len(keys), np.int64)
    seeds, free = np.zeros(-(-n // KEYS_PER_BUCKET), np.uint32), np.ones(n, bool)
    buckets = (mix(keys) % np.uint64(max(1, len(seeds)))).astype(np.int64)
    order = np.argsort(buckets, kind="stable")
    members = np.split(order, np.searchsorted(buckets[order], np.arange(1, len(seeds))))
    for b in sorted(range(len(seeds)), key=lambda b: -len(members[b])):
        at, tries = 1, 16
        while len(members[b]):
            slot = slot_of(keys[members[b]][:, None], np.arange(at, at + tries), n)
            rows = np.sort(slot, axis=0)
            fits = free[slot].all(axis=0) & (rows[1:] != rows[:-1]).all(axis=0)
            if fits.any():
                seeds[b] = at + (first := int(fits.argmax()))
                slots[members[b]] = slot[:, first]
                free[slot[:, first]] = False
                break
            at, tries = at + tries, min(tries * 4, 1 << 14)
    return seeds, slots


def slot_of(keys: np.ndarray, seeds: np.ndarray, n: int) -> np.ndarray:
    return (mix(keys ^ mix(seeds.astype(np.uint64))) % np.uint64(n)).astype(np.int64)


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mix(keys, 5) >> np.uint64(32)).astype("<u4")


def find(keys: np.ndarray, seeds: bytes, fingerprints: bytes, extents: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Whether a block's index holds each of ``keys``, and where their documents start and end."""
    seeds, marks = np.frombuffer(seeds, "<u4"), np.frombuffer(fingerprints, "<u4")
    slots = slot_of(keys, seeds[(mix(keys) % np.uint64(len(seeds))).astype(np.int64)], len(marks))
    return marks[slots] == _fingerprint(keys), np.frombuffer(extents, "<u8").reshape(-1, 2)[slots].astype(np.int64)


def _block(part: int, number: int, ids: list[int | None], texts: list[bytes]) -> dict:
    lengths = np.array([len(t) // 4 for t in texts], np.int64)
    starts = np.cumsum(lengths) - lengths
    keyed = [i for i, id in enumerate(ids) if id is not None]
    keys, first = np.unique(np.array([ids[i] for i in keyed], np.int64), return_index=True)
    seeds, slots = perfect_hash(keys.view(np.uint64))
    fingerprints, extents, rows = np.empty(len(keys), "<u4"), np.empty((len(keys), 2), "<u8"), np.array(keyed, int)[first]
    fingerprints[slots] = _fingerprint(keys.view(np.uint64))
    extents[slots] = np.stack([starts[rows], starts[rows] + lengths[rows]], axis=1)
    return {"part": part, "block": number, "first_id": keys[0].item() if len(keys) else None,
            "last_id": keys[-1].item() if len(keys) else None, "n_docs": len(ids), "n_tokens": int(lengths.sum()),
            "payload": b"".join(texts), "ids": ids, "lengths": lengths.tolist(), "seeds": seeds.astype("<u4").tobytes(),
            "fingerprints": fingerprints.tobytes(), "extents": extents.tobytes()}


_TYPES = pa.schema([
    ("part", pa.int32()), ("block", pa.int32()), ("first_id", pa.int64()), ("last_id", pa.int64()), ("n_docs", pa.int32()),
    ("n_tokens", pa.int64()), ("payload", pa.binary()), ("ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())),
    ("seeds", pa.binary()), ("fingerprints", pa.binary()), ("extents", pa.binary())])


def _encode(definition):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, number = Encoder(definition.value), TaskContext.get().partitionId(), 0
        end, ids, texts, size = np.array([END], "<u4").tobytes(), [], [], 0
        for batch in batches:
            for id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(id)
                texts.append(encode(text.as_py() or "") + end)
                size += len(texts[-1]) // 4
                if size >= BLOCK_TOKENS or len(ids) == BLOCK_DOCS:
                    yield pa.RecordBatch.from_pylist([_block(part, number, ids, texts)], _TYPES)
                    number, ids, texts, size = number + 1, [], [], 0
        if ids:
            yield pa.RecordBatch.from_pylist([_block(part, number, ids, texts)], _TYPES)
    return run


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, id: str = "doc_id", text: str = "text") -> None:
    """Encode every text and write the blocks to ``folder`` in ascending id order.

    A null text counts as empty: it has the closing id only.  Rows without an id
    come first and have no key; of a repeated id the first row in text order is
    the one that its key finds.  An empty table gives an empty folder of blocks.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    with small_batches(docs.sparkSession):
        (rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(_encode(definition), SCHEMA)
         .write.option("compression", "zstd").parquet(folder))


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            sizes = np.array(row["lengths"], np.int64)
            ends = np.cumsum(sizes)
            starts = ends - sizes
            keyed = np.array([i for i, id in enumerate(row["ids"]) if id is not None], int)
            if len(keyed):
                keys, first = np.unique(np.array([row["ids"][i] for i in keyed], np.int64), return_index=True)
                held, places = find(keys.view(np.uint64), row["seeds"], row["fingerprints"], row["extents"])
                if not held.all():
                    raise ValueError(f"the index of part {row['part']}, block {row['block']} misses id {keys[~held][0]}")
                starts[keyed[first]], ends[keyed[first]] = places.T
            sizes = ends - starts
            sums = [zlib.crc32(row["payload"][4 * a:4 * b]) for a, b in zip(starts, ends)]
            k = len(sizes)
            yield pa.record_batch(
                [pa.array([row["part"]] * k, pa.int32()), pa.array([row["block"]] * k, pa.int32()),
                 pa.array(row["ids"], pa.int64()), pa.array(starts), pa.array(sizes), pa.array(sums, pa.int64())],
                ["part", "block", "doc_id", "at", "n_tokens", "ids_crc32"])


def read_entries(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, computed from the written payloads.

    Documents are found by their block's index; rows without an id and further
    ones of a repeated id, which have no key, by the lengths before them.
    """
    blocks = spark.read.schema(SCHEMA).parquet(folder)
    sizes = blocks.select("part", "block", "n_tokens")
    before = lambda w: F.coalesce(F.sum("n_tokens").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    parts = parts.select("part", before(Window.orderBy("part")).alias("_part"))
    starts = sizes.withColumn("_block", before(Window.partitionBy("part").orderBy("block"))).join(parts, "part")
    found = blocks.select("part", "block", "ids", "lengths", "payload", "seeds", "fingerprints", "extents").mapInArrow(
        _entries, "part int, block int, doc_id long, at long, n_tokens long, ids_crc32 long")
    return found.join(starts.select("part", "block", "_part", "_block"), ["part", "block"]).select(
        "doc_id", (F.col("_part") + F.col("_block") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def lookup(spark: SparkSession, folder: str, id: int) -> np.ndarray | None:
    """Token ids of one document, the closing one included; None for an unknown id."""
    blocks = spark.read.schema(SCHEMA).parquet(folder).where((F.col("first_id") <= id) & (F.col("last_id") >= id))
    key = np.array([id], np.int64).view(np.uint64)
    for row in blocks.orderBy("part", "block").select("payload", "seeds", "fingerprints", "extents").toLocalIterator():
        held, places = find(key, row["seeds"], row["fingerprints"], row["extents"])
        if held[0]:
            start, end = places[0].tolist()
            return np.frombuffer(row["payload"], "<u4")[start:end]
    return None


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
