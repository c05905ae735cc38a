"""Benchmark items inside documents: size-partitioned MinHash search, then exact containment.

A short item in a long text has a tiny Jaccard similarity with it, so MinHash of
whole texts would miss it.  Items are therefore partitioned by size, and for
each partition a text is cut into overlapping windows of about that size, such
that every passage no longer than the partition's items lies whole in one.
Item and window signatures are one-permutation MinHashes: the least shingle
hash in each of ``BINS`` bins.  An item that shares a minimum with a window of
a text is a candidate, and counts when the text holds at least ``percent`` of
the item's distinct shingles.

Words are runs of letters and digits in lower case; shingles hold five.  An
item of fewer words is compared by one shingle of its own length.  Documents
stay where they are: items travel to them in blocks of ``BLOCK``, which bounds
what a task holds for any number of items.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.shingles import WIDTH, mix, sequence
from ledgerlens.llm.staging import stored

BINS_LOG2 = 12
BLOCK = 20_000
WORD = re.compile(r"\w+")


def _words(text: str | None) -> list[str]:
    return WORD.findall(text.lower()) if text else []


def _bins(hashes: np.ndarray) -> np.ndarray:
    return mix(hashes, 3) >> np.uint64(64 - BINS_LOG2)


def minima(hashes: np.ndarray) -> np.ndarray:
    """One-permutation MinHash: the least hash of each bin that has any."""
    hashes = np.sort(hashes)
    return hashes[np.unique(_bins(hashes), return_index=True)[1]]


class Partition:
    """Items whose shingle count lies in (size / 2, size], with an index from minima to items."""

    def __init__(self, size: int, items: list[tuple[int, np.ndarray]]):
        self.size, self.items = size, items
        signs = [minima(h) for _, h in items]
        values = np.concatenate(signs)
        order = np.argsort(values, kind="stable")
        self.values, self.owners = values[order], np.repeat(np.arange(len(items)), [len(s) for s in signs])[order]

    def candidates(self, hashes: np.ndarray) -> set[int]:
        """Items that share a minimum with some window of a text, given the text's shingles in order."""
        at = np.searchsorted(self.values, hashes)
        known = np.flatnonzero(self.values[np.minimum(at, len(self.values) - 1)] == hashes)
        found: set[int] = set()
        for window in np.unique(np.concatenate([known // self.size, np.maximum(known // self.size - 1, 0)])):
            least = minima(hashes[window * self.size:(window + 2) * self.size])
            lo, hi = (np.searchsorted(self.values, least, side) for side in ("left", "right"))
            for a, b in zip(lo[lo < hi], hi[lo < hi]):
                found.update(self.owners[a:b].tolist())
        return found


def _partitions(block: list[tuple[int, str]]) -> dict[int, list[Partition]]:
    """Partitions by shingle width and then by size."""
    groups: dict[tuple[int, int], list] = {}
    for id, text in block:
        tokens = _words(text)
        if tokens:
            hashes = np.unique(sequence(tokens))
            groups.setdefault((min(WIDTH, len(tokens)), (len(tokens) - 1).bit_length()), []).append((id, hashes))
    out: dict[int, list[Partition]] = {}
    for (width, log2), items in sorted(groups.items()):
        out.setdefault(width, []).append(Partition(1 << log2, items))
    return out


def _search(index, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = _words(text.as_py())
                for width, parts in index.value.items():
                    if len(tokens) < width:
                        continue
                    hashes, own = sequence(tokens, width), None
                    for part in parts:
                        for i in part.candidates(hashes):
                            own = np.unique(hashes) if own is None else own
                            item, shingles = part.items[i]
                            shared = len(np.intersect1d(own, shingles, assume_unique=True))
                            if 100 * shared >= percent * len(shingles):
                                out.append((id, item, shared, len(shingles)))
            columns = list(zip(*out)) or [()] * 4
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "n_shared", "n_shingles"])
    return run


def contaminated(docs: DataFrame, items: DataFrame, percent: int = 80, id: str = "doc_id", text: str = "text",
                 item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``doc_id, item_id, n_shared, n_shingles``: every document with every item that it holds.

    Null and empty texts hold nothing and are held by nothing; a null id stays
    null.  Each row of ``docs`` is searched, so repeated rows give repeated
    results; repeated items count once.  Without items the result is empty.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id).cast("long"), F.col(text))
    schema = "doc_id long, item_id long, n_shared long, n_shingles long"
    listed = stored(items.where(F.col(item_text).isNotNull()).select(F.col(item_id).cast("long"), item_text)
                    .distinct(), "items").toLocalIterator()
    found = spark.createDataFrame([], schema)
    while block := [tuple(r) for r in islice(listed, BLOCK)]:
        index = spark.sparkContext.broadcast(_partitions(block))
        found = found.unionByName(rows.mapInArrow(_search(index, percent), schema))
    return found
