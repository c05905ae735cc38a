"""Spelling variants: words one edit apart, found by walking all words down one trie together.

The trie is a distributed table of nodes (a word beginning each) with their
edges.  A walk is a row (word, position, node, edits).  Each round joins all
walks with the nodes that they stand on and moves them one level down, either
along the word's own next letter or, once, with a letter inserted, deleted or
replaced; walks that reach the end of another word with one edit make the two
neighbours.

* An edit lies in a word's second half or in the second half of the word read
  backwards.  Both readings are in the trie, and a walk starts in the middle of
  its word, where few branches are left.
* Each edge knows the lengths and next letters of what lies below, so walks
  that can't end in a word stop before they are shuffled.  Below an edge that
  leads to one word only, the two words are compared at once.  So the number of
  rounds is the greatest depth at which words still branch, less where they start.
* A node has at most one edge for each letter, so no row meets an unbounded group.
* Each letter of a walk is a round, so the few runs of ``LONG`` letters and more meet in one join
  instead: two of them are neighbours if they are equal once either has lost one letter, or none.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.staging import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTER = "[A-Za-zÀ-ÿ]"
LONG = 40
#: Forms grow in use by a factor from link to link, so 2^5 links are more than a chain of 64-bit counts can have.
DOUBLINGS = 5


def word_counts(docs: DataFrame, text: str = "text", min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word, n``: runs of Latin letters in whole texts, A-Z in lower case, with their number of occurrences.

    A null text has no words; repeated rows count each time.
    """
    runs = F.regexp_extract_all(F.col(text), F.lit(f"{LETTER}{{{min_length},}}"), F.lit(0))
    raw = docs.select(F.explode(runs).alias("run")).groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    return raw.groupBy(F.translate("run", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n")).where(
        F.col("n") >= min_count)


def _from(word: str | Column, at: int | Column, length: int | Column = 1) -> Column:
    """Letters of ``word`` from position ``at``, counted from 0."""
    lit = lambda x: x if isinstance(x, Column) else F.lit(x)
    return F.substring(F.col(word) if isinstance(word, str) else word, lit(at) + 1, lit(length))


def _bit(n: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), n.cast("int"))


def _length_bit(left: Column) -> Column:
    return _bit(F.least(left, F.lit(62)))


def _letters_bit(word: str | Column, at: Column) -> Column:
    return _bit(F.pmod(F.xxhash64(_from(word, at, 2)), F.lit(63)))


def _node(reading: str, back: str, depth: Column) -> Column:
    return F.xxhash64(F.col(back), depth, _from(reading, 0, depth))


def _readings(words: DataFrame) -> DataFrame:
    """Each word forwards and backwards, with the depth at which its walk starts."""
    size = F.length("word")
    ways = F.array(F.struct(F.lit(False).alias("back"), F.col("word").alias("reading"), F.floor(size / 2).alias("start")),
                   F.struct(F.lit(True).alias("back"), F.reverse("word").alias("reading"), F.ceil(size / 2).alias("start")))
    return words.select(F.inline(ways)).select("back", "reading", F.col("start").cast("int").alias("start"))


def _trie(readings: DataFrame) -> DataFrame:
    """``node, edges``: for each letter the child, what lies below it, and the word if there is only one.

    The edge without a letter ends a word.  Levels above the first start are left out.
    """
    first = readings.agg(F.min("start")).first()[0]
    size = F.length("reading")
    steps = readings.select("back", "reading", F.explode(F.sequence(F.lit(first), size)).alias("depth"))
    edges = steps.select(
        _node("reading", "back", F.col("depth")).alias("node"), _from("reading", F.col("depth")).alias("letter"),
        _node("reading", "back", F.col("depth") + 1).alias("child"), "reading",
        _length_bit(F.greatest(size - F.col("depth") - 1, F.lit(0))).alias("length"),
        _letters_bit("reading", F.col("depth") + 1).alias("letters"))
    edges = edges.groupBy("node", "letter", "child").agg(
        F.bit_or("length").alias("lengths"), F.bit_or("letters").alias("letters"),
        F.when(F.count(F.lit(1)) == 1, F.min("reading")).alias("only"))
    return edges.groupBy("node").agg(
        F.collect_list(F.struct("letter", "child", "lengths", "letters", "only")).alias("edges"))


def _move(walks: DataFrame, trie: DataFrame) -> DataFrame:
    """Every walk one level further; ``near`` is set on those that ended in another word."""
    at, size, letter = F.col("at"), F.length("reading"), F.col("edge.letter")
    same, fresh = letter == _from("reading", at), F.col("edits") == 0
    step = lambda when, by, edits: F.when(when, F.struct((at + by).alias("at"), edits.cast("int").alias("edits")))
    steps = F.array(
        step(same, 1, F.col("edits")),
        step(fresh & ~same & (at < size), 1, F.lit(1)),               # replaced
        step(fresh, 0, F.lit(1)),                                     # inserted
        step(fresh & (letter == _from("reading", at + 1)), 2, F.lit(1)))  # deleted
    on = walks.join(trie, "node").select("back", "reading", "at", "edits", F.explode("edges").alias("edge"))

    ended = on.where((letter == "") & (size - at + F.col("edits") == 1)).select(
        "back", "reading", "at", F.col("edge.child").alias("node"), "edits", F.col("edge.only").alias("near"))
    moved = on.where(letter != "").select("back", "reading", "edge", F.explode(steps).alias("to")).where(
        F.col("to").isNotNull()).select("back", "reading", "edge", "to.at", "to.edits")
    has = lambda bits, bit: F.col(bits).bitwiseAND(bit) != 0
    able = (F.col("edits") == 0) | (has("edge.lengths", _length_bit(F.greatest(size - at, F.lit(0))))
                                    & has("edge.letters", _letters_bit("reading", at)))
    only = F.col("edge.only")
    moved = moved.where(able & (at <= size)).where(
        only.isNull() | (F.levenshtein("reading", only, 1) == 1)).select(
        "back", "reading", "at", F.col("edge.child").alias("node"), "edits", only.alias("near"))
    return moved.unionByName(ended)


def _long_neighbours(words: DataFrame) -> DataFrame:
    """Neighbours among words of at least ``LONG`` letters, by what is left of them without one letter."""
    size = F.length("word")
    without = F.transform(F.sequence(F.lit(0), size), lambda i: F.xxhash64(
        F.concat(_from("word", 0, i), F.substring("word", i + 2, size))))
    rests = words.where(size >= LONG).select("word", F.explode(F.array_distinct(without)).alias("rest"))
    return rests.join(rests.withColumnRenamed("word", "near"), "rest").where(
        F.levenshtein("word", "near", 1) == 1).select("word", "near")


def neighbours(words: DataFrame) -> DataFrame:
    """``word, near``: all ordered pairs of distinct words that one insertion, deletion or replacement turns into each other."""
    words = stored(words.select("word").where("word is not null").distinct(), "distinct-words")
    return stored(_walked(words.where(F.length("word") <= LONG)).unionByName(_long_neighbours(words)).distinct(),
                  "neighbours")


def _walked(words: DataFrame) -> DataFrame:
    readings = stored(_readings(words), "readings")
    if readings.isEmpty():
        return words.select("word", F.col("word").alias("near"))
    trie = _trie(readings).repartition("node").persist()
    walks = readings.select("back", "reading", F.col("start").alias("at"),
                            _node("reading", "back", F.col("start")).alias("node"), F.lit(0).alias("edits"))
    rounds = []
    while not walks.isEmpty():
        rounds.append(stored(_move(walks, trie), "walks"))
        walks = rounds[-1].where("near is null").drop("near")
    forwards = lambda c: F.when(F.col("back"), F.reverse(c)).otherwise(F.col(c))
    met = reduce(DataFrame.unionByName, rounds).where("near is not null and near != reading")
    trie.unpersist()
    return met.select(forwards("reading").alias("word"), forwards("near").alias("near"))


def spelling_variants(words: DataFrame, factor: int = 5) -> DataFrame:
    """Group the distinct words of ``word, n`` by the more common word that each is a variant of.

    Returns ``word, form, root, n, n_near, form_n``: the form is the most common
    neighbour (ties: the first in code-point order) if it is at least ``factor``
    times as common as the word, else null; the root is where forms lead in the
    end.  An empty table gives an empty result.
    """
    words = stored(words.select("word", "n"), "words")
    met = neighbours(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = met.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"),
                                   F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    formed = words.join(best, "word", "left").withColumn("form_n", -F.col("best.less"))
    is_form = F.col("form_n") >= factor * F.col("n")
    formed = stored(formed.select("word", F.when(is_form, F.col("best.near")).alias("form"), "n",
                                  F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                  F.when(is_form, F.col("form_n")).alias("form_n")), "forms")
    up = formed.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(DOUBLINGS):
        further = up.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        up = stored(up.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root")), "roots")
    return formed.join(up, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
