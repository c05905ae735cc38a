"""Groups of near-duplicate documents by an exact Jaccard join on word shingles.

Two texts link when their shingle sets share at least ``percent`` of their
union, so each holds ``need = percent * n / 100`` tokens of the other.  Such a
pair must share ``l`` tokens among the first ``n - need + l`` of each set under
*every* global token order.  One order yields the candidates, with ``l = SHARED``;
further orders, checked before any set is compared in full, discard most of the
false ones.

* The first order puts rare shingles first.  How common a shingle is comes
  from a counting sketch over all documents; its errors change only the order,
  and any order is exact.
* Texts with equal sets are one node, so copies cost nothing further.
* Tokens that exactly the same sets hold are one token with a weight: the
  many shingles that a few copies have in common cost one row for each copy.
* The number of prefix tokens that two texts share bounds their whole overlap;
  pairs whose bound is too low are dropped before their sets are fetched.
* Groups of near copies are joined by stars: in each round every node is
  compared with one representative of another component that it shares most
  prefix tokens with.  What then still lies in different components is
  compared pair by pair.  No link between two components is lost, and a
  group of k near copies costs about k comparisons, not k * k.

Rows with a null id, and texts without words, link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.shingles import mix, shingle_set
from ledgerlens.llm.staging import stored

SKETCH_BITS = 22
CHUNK_BITS = 16
FURTHER_ORDERS = (1, 2)
#: Tokens that a pair must share under the first order; chance matches of a few common phrases stay below.
SHARED = 6
#: Pairwise comparison starts once a round of stars links less than this share of the nodes.
LEAST_LINKED = 0.05


def _set_id(tokens: np.ndarray) -> int:
    """One signed 64-bit id for a set; n sets collide with a chance of about n^2 / 2^65."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(tokens.tobytes())).view(np.int64))


def _slot(tokens: np.ndarray) -> np.ndarray:
    return (mix(tokens, 7) >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document, then the task's sketch in chunks."""
    counts = np.zeros(1 << SKETCH_BITS, np.uint32)
    names = ["doc_id", "n_shingles", "set_id", "chunk", "counts"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
    for batch in batches:
        ids, sizes, keys, slots = batch.column(0), [], [], []
        for i, text in enumerate(batch.column(1)):
            tokens = shingle_set(text.as_py())
            sizes.append(len(tokens))
            keys.append(_set_id(tokens) if len(tokens) and ids[i].is_valid else None)
            slots.append(_slot(tokens))
        if slots:
            counts += np.bincount(np.concatenate(slots), minlength=len(counts)).astype(np.uint32)
        none = [pa.nulls(len(ids), t) for t in types[3:]]
        yield pa.record_batch([ids, pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), *none], names)
    # A counter above 255 within one task is common in any case.
    chunks = np.minimum(counts, 255).astype(np.uint8).reshape(-1, 1 << CHUNK_BITS)
    used = np.flatnonzero(chunks.any(axis=1))
    none = [pa.nulls(len(used), t) for t in types[:3]]
    yield pa.record_batch([*none, pa.array(used, pa.int32()),
                           pa.array([chunks[i].tobytes() for i in used], pa.binary())], names)


def _levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the chunks of all tasks; of each counter only its magnitude is kept."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            total = sums.setdefault(chunk, np.zeros(1 << CHUNK_BITS, np.int64))
            total += np.frombuffer(counts, np.uint8)
    levels = [np.ceil(np.log2(s + 1.0) * 2).astype(np.uint8).tobytes() for s in sums.values()]
    yield pa.record_batch([pa.array(list(sums), pa.int32()), pa.array(levels, pa.binary())], ["chunk", "levels"])


def _commonness(measured: DataFrame) -> np.ndarray:
    """The merged sketch: a fixed 4 MB, whatever the number of documents."""
    out = np.zeros(1 << SKETCH_BITS, np.uint8)
    chunks = measured.where("chunk is not null").select("chunk", "counts").repartition("chunk")
    for row in chunks.mapInArrow(_levels, "chunk int, levels binary").collect():
        out[row["chunk"] << CHUNK_BITS:(row["chunk"] + 1) << CHUNK_BITS] = np.frombuffer(row["levels"], np.uint8)
    return out


def _prefix_length(n: int, percent: int, shared: int = 1) -> int:
    return n - -(-percent * n // 100) + shared


def _first(tokens: np.ndarray, keys: np.ndarray, k: int) -> np.ndarray:
    return tokens if k >= len(tokens) else tokens[np.argpartition(keys, k - 1)[:k]]


def _prefixes(levels, percent: int):
    """Each set's prefix tokens, and one row without a token for its size and the place where its prefix ends."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, seen = levels.value, set()
        for batch in batches:
            parts, keys, sizes, ends = [], [], [], []
            for text in batch.column(1):
                tokens = shingle_set(text.as_py())
                if not len(tokens) or (key := _set_id(tokens)) in seen:
                    continue
                seen.add(key)
                order = (common[_slot(tokens)].astype(np.uint64) << np.uint64(55)) | (mix(tokens) >> np.uint64(9))
                k = min(len(tokens), _prefix_length(len(tokens), percent, SHARED))
                ends.append(int(np.partition(order, k - 1)[k - 1]))
                parts.append(_first(tokens, order, k))
                keys.append(key)
                sizes.append(len(tokens))
            if parts:
                tokens, k = np.concatenate(parts).view(np.int64), len(keys)
                yield pa.record_batch([
                    pa.concat_arrays([pa.array(tokens), pa.nulls(k, pa.int64())]),
                    pa.array(np.concatenate([np.repeat(np.array(keys, np.int64), list(map(len, parts))), keys])),
                    pa.concat_arrays([pa.nulls(len(tokens), pa.int32()), pa.array(sizes, pa.int32())]),
                    pa.concat_arrays([pa.nulls(len(tokens), pa.int64()), pa.array(ends, pa.int64())])],
                    ["token", "set_id", "n", "end"])
    return run


def _packed(percent: int):
    """The whole set of each text, and its prefixes under the further orders."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sets, firsts = [], [], []
            for text, key in zip(batch.column(0), batch.column(1).to_pylist()):
                tokens = shingle_set(text.as_py())
                if len(tokens) and _set_id(tokens) == key:
                    k = _prefix_length(len(tokens), percent)
                    keys.append(key)
                    sets.append(tokens.tobytes())
                    firsts.append(b"".join(np.sort(_first(tokens, mix(tokens, s), k)).tobytes() for s in FURTHER_ORDERS))
            yield pa.record_batch([pa.array(keys, pa.int64()), pa.array(sets, pa.binary()),
                                   pa.array(firsts, pa.binary())], ["set_id", "tokens", "firsts"])
    return run


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted sets."""
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    return int(np.count_nonzero(b[np.minimum(at, len(b) - 1)] == a))


LINK = ["a", "b", "a_label", "b_label"]


def _linked(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for sets, firsts in zip(zip(*(batch.column(i) for i in (4, 6))), zip(*(batch.column(i) for i in (5, 7)))):
                orders = [np.frombuffer(x.as_buffer(), np.uint64).reshape(len(FURTHER_ORDERS), -1) for x in firsts]
                if all(_shared(x, y) for x, y in zip(*orders)):
                    a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in sets)
                    both = _shared(a, b)
                    keep.append(100 * both >= percent * (len(a) + len(b) - both))
                else:
                    keep.append(False)
            yield batch.select(LINK).filter(pa.array(keep, pa.bool_()))
    return run


def _verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the candidate pairs ``a, b`` that pass every further order and the exact comparison."""
    pairs = stored(pairs, "pairs")
    used = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    sets = sets.join(stored(used, "used"), "set_id", "left_semi")
    side = lambda x: sets.select(F.col("set_id").alias(x), F.col("tokens").alias(f"{x}_tokens"),
                                 F.col("firsts").alias(f"{x}_firsts"))
    wide = pairs.join(side("a"), "a").join(side("b"), "b")
    return wide.select(*LINK, "a_tokens", "a_firsts", "b_tokens", "b_firsts").mapInArrow(
        _linked(percent), ", ".join(f"{c} long" for c in LINK))


def _enough(n: Column, percent: int) -> Column:
    """Prefix tokens that a set of ``n`` must share with a partner: ``SHARED``, or all it needs if fewer."""
    return F.least(F.lit(SHARED), F.ceil(n * percent / 100))


def _weighted(met: DataFrame) -> DataFrame:
    """One token, with ``weight``, for all that the same sets hold; lists of sets are told apart by 128 bits."""
    lists = met.groupBy("token").agg(F.count("*").alias("_size"), F.bit_xor("set_id").alias("_ids"),
                                     F.bit_xor(F.xxhash64("set_id")).alias("_hashes"))
    one_each = lists.groupBy("_size", "_ids", "_hashes").agg(F.min("token").alias("token"), F.count("*").alias("weight"))
    return met.join(one_each.select("token", "weight"), "token")


def _shared_entries(entries: DataFrame, percent: int) -> DataFrame:
    """Entries ``token, weight, set_id, n, end, most, label`` of the prefix tokens that several sets hold.

    ``most`` bounds what a set has in common with any set whose prefix ends no
    earlier: such common tokens lie in both prefixes or in the set's own rest.
    """
    # One shuffle and one sort find the tokens of several sets and drop the entries that copies in other tasks repeat.
    sets = Window.partitionBy("token").orderBy("set_id")
    near = {"_before": F.lag("set_id").over(sets), "_lo": F.min("set_id").over(Window.partitionBy("token")),
            "_hi": F.max("set_id").over(Window.partitionBy("token"))}
    met = (entries.where("token is not null").select("token", "set_id").withColumns(near)
           .where("_lo < _hi and (_before is null or _before < set_id)").select("token", "set_id"))
    met = stored(met, "met")
    met = stored(_weighted(met), "weighted")
    rest = F.greatest(F.lit(0), F.ceil(F.col("n") * percent / 100) - SHARED)
    facts = entries.where("token is null").select("set_id", "n", "end").distinct()
    able = (met.groupBy("set_id").agg(F.sum("weight").alias("count")).join(facts, "set_id")
            .where(F.col("count") >= _enough(F.col("n"), percent))
            .select("set_id", "n", "end", (F.col("count") + rest).cast("int").alias("most")))
    return stored(met.join(able, "set_id").withColumn("label", F.col("set_id")), "shared")


def _similar(most: Column, n: Column, m: Column, percent: int) -> Column:
    """Whether sets of ``n`` and ``m`` tokens with up to ``most`` common ones can be similar."""
    return most * (100 + percent) >= percent * (n + m)


def _possible(x: str, y: str, percent: int) -> Column:
    """Whether two sets can link by their sizes and by the bound of the one whose prefix ends first."""
    c = lambda side, name: F.col(f"{side}.{name}")
    most = F.when(c(x, "end") <= c(y, "end"), c(x, "most")).otherwise(c(y, "most"))
    return _similar(F.least(most, c(x, "n"), c(y, "n")), c(x, "n"), c(y, "n"), percent)


def _open(labelled: DataFrame, percent: int) -> DataFrame:
    """Entries that can still link two components.

    Of two similar sets, the one whose prefix ends first has a bound that
    allows it.  Heavily edited copies have none, and no partner that ends before
    them, so they leave every token that they share with a large group.
    """
    split = labelled.groupBy("token").agg(
        F.min("label").alias("_lo"), F.max("label").alias("_hi"), F.min("n").alias("_n")).where("_lo < _hi")
    met = labelled.join(split.select("token", "_n"), "token")
    smallest = F.greatest("_n", F.ceil(F.col("n") * percent / 100))
    met = met.withColumn("_able", _similar(F.col("most"), F.col("n"), smallest, percent)).drop("_n")
    first = met.where("_able").groupBy("token").agg(F.min("end").alias("_first"))
    met = met.join(first, "token").where(F.col("_able") | (F.col("end") >= F.col("_first"))).drop("_able", "_first")
    able = met.groupBy("set_id", "n").agg(F.sum("weight").alias("count")).where(F.col("count") >= _enough(F.col("n"), percent))
    return stored(met.join(able.select("set_id"), "set_id", "left_semi"), "open")


def _can_overlap(n: str, m: str, shared: str, percent: int) -> Column:
    """Whether sets of ``n`` and ``m`` tokens can be similar, given how many tokens their prefixes share.

    Of the set whose prefix ends first in the global order, every common token
    lies in both prefixes or in its own rest, so the larger rest bounds what
    can be added to the shared ones.
    """
    rest = lambda x: F.greatest(F.lit(0), F.ceil(F.col(x) * percent / 100) - SHARED)
    return (F.col(shared) + F.greatest(rest(n), rest(m))) * (100 + percent) >= percent * (F.col(n) + F.col(m))


def _stars(entries: DataFrame, turn: int, percent: int) -> DataFrame:
    """For each set the representative of another component that it shares most prefix tokens with.

    The least edited set of a component stands for it: most others are similar to it.
    """
    one = lambda edits: F.struct("label", edits.alias("edits"), F.xxhash64("set_id", F.lit(turn)).alias("draw"),
                                 "set_id", "n", "end", "most")
    edits = F.col("n") - F.col("most")
    ends = entries.groupBy("token").agg(F.min(one(edits)).alias("lo"), F.max(one(-edits)).alias("hi"))
    other = F.when(F.col("label") == F.col("lo.label"), F.col("hi")).otherwise(F.col("lo"))
    met = (entries.alias("x").join(ends, "token").withColumn("y", other).where(_possible("x", "y", percent))
           .select(F.col("x.set_id").alias("a"), F.col("x.label").alias("a_label"), F.col("x.n").alias("n"), "weight",
                   F.col("y.set_id").alias("b"), F.col("y.label").alias("b_label"), F.col("y.n").alias("m"))
           .groupBy(*LINK, "n", "m").agg(F.sum("weight").alias("count")).where(_can_overlap("n", "m", "count", percent)))
    best = met.groupBy("a", "a_label").agg(F.max(F.struct("count", "b", "b_label")).alias("_to"))
    # Two sets often choose each other; such a pair is compared once.
    ends = [F.struct(F.col(x).alias("set_id"), F.col(f"{x}_label").alias("label")) for x in ("a", "_to.b")]
    pairs = best.select(F.least(*ends).alias("a"), F.greatest(*ends).alias("b")).distinct()
    return pairs.select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b"),
                        F.col("a.label").alias("a_label"), F.col("b.label").alias("b_label"))


def _relabelled(entries: DataFrame, found: DataFrame) -> DataFrame:
    """Entries whose label follows two links towards smaller ones.

    Longer chains keep several labels; their parts may be compared once more,
    and the final components unite them.
    """
    up = (found.groupBy(F.greatest("a_label", "b_label").alias("label"))
          .agg(F.min(F.least("a_label", "b_label")).alias("_up")))
    further = up.select(F.col("label").alias("_up"), F.col("_up").alias("_top"))
    to = up.join(further, "_up", "left").select("label", F.coalesce("_top", "_up").alias("_to"))
    return entries.join(to, "label", "left").select(
        "token", "weight", "set_id", "n", "end", "most", F.coalesce("_to", "label").alias("label"))


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id, n_shingles, component_id``.

    ``component_id`` is the smallest id that links lead to, the document's own
    included.  Repeated rows give repeated results; a null id stays null.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    measured = stored(docs.mapInArrow(
        _measure, "doc_id long, n_shingles long, set_id long, chunk int, counts binary"), "measured")
    rows = measured.where("chunk is null").select("doc_id", "n_shingles", "set_id")

    levels = spark.sparkContext.broadcast(_commonness(measured))
    entries = stored(docs.where("doc_id is not null").mapInArrow(
        _prefixes(levels, percent), "token long, set_id long, n int, end long"), "prefixes")
    still = _open(_shared_entries(entries, percent), percent)

    one_each = (rows.join(still.select("set_id").distinct(), "set_id", "left_semi")
                .groupBy("set_id").agg(F.min("doc_id").alias("doc_id")))
    sets = stored(docs.join(stored(one_each, "chosen"), "doc_id").select("text", "set_id").mapInArrow(
        _packed(percent), "set_id long, tokens binary, firsts binary"), "sets")

    links, turn = None, 0
    while nodes := still.select("set_id").distinct().count():
        found = stored(_verify(_stars(still, turn, percent), sets, percent), "links")
        links, turn = found if links is None else links.unionByName(found), turn + 1
        if not (linked := found.count()):
            break
        still = _open(_relabelled(still, found), percent)
        if linked < LEAST_LINKED * nodes:
            break
    x, y = still.alias("x"), still.alias("y")
    rest = x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.label") < F.col("y.label"))
                  & _possible("x", "y", percent)).select(
        F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b"), F.col("x.label").alias("a_label"),
        F.col("y.label").alias("b_label"), F.col("x.n").alias("n"), F.col("y.n").alias("m"), F.col("x.weight").alias("weight"))
    rest = rest.groupBy(*LINK, "n", "m").agg(F.sum("weight").alias("count")).where(
        (F.col("count") >= _enough(F.least("n", "m"), percent)) & _can_overlap("n", "m", "count", percent))
    found = _verify(rest, sets, percent)
    links = stored(found if links is None else links.unionByName(found), "links")

    known = connected_components(links).withColumnRenamed("node", "set_id")
    classes = (rows.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("least"))
               .join(known, "set_id", "left").withColumn("component", F.coalesce("component", "set_id")))
    least = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    named = classes.join(least, "component").select("set_id", "component_id")
    return rows.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
