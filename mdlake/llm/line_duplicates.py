"""Repeated lines removed across a corpus, also where they differ by a few edits.

Lines count as alike when they differ by one edit at most. They are compared by a segment-partition join: a line is cut into two
segments, one more than the edits allowed, so one of them occurs unchanged in each line alike. Segments are indexed by place and line length,
and each line looks up only those of its own substrings that a segment of an equal or one character shorter line may equal. Where
many lines share a segment, they are cut into FINE segments instead, of which all but one must agree. Found pairs are
verified by edit distance on bit vectors that cover the diagonals next to the main one. Equal lines are merged before all
this, so a frequent line costs one row. Everything runs as DataFrame expressions.

The first of a group of alike lines stays, in the order of document id, text hash and line number; the others go. A line
goes as soon as one earlier line is alike. Lines shorter than ``least`` characters, such as menu entries, go only if an earlier line
is equal, since one edit can make another word of them. Blank lines always stay.

Defined cases: a null or empty text stays as it is; rows that repeat id and text are one document and keep the same lines; null ids
come first; columns named ``n_lines`` or ``n_removed`` are replaced, other columns are kept; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mdlake.sources.staging import staged


#: Lines under one key beyond which they get finer keys.
CROWD = 50
FINE = 32


def segment_keys(line: Column, parts: int, shorter: int) -> Column:
    """One key for each of ``parts`` equal segments: the text before and after it, and the length.

    shorter: give the keys that a line with so many characters less would have if the difference lay in the segment left out.
    """
    length = F.length(line) - shorter

    def key(i: Column) -> Column:
        start, end = F.floor(length * i / parts).cast("int"), F.floor(length * (i + 1) / parts).cast("int")
        return F.xxhash64(i, length, F.left(line, start), F.right(line, length - end))

    return F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), key)


def within_edits(x: Column, y: Column, edits: int) -> Column:
    """Whether two arrays of characters differ by at most ``edits`` inserted, deleted or replaced ones.

    After each character of ``y``, bit d of state e tells whether the part read matches, with e edits, a start of ``x`` that is
    d - edits characters longer.
    """
    band = (1 << 2 * edits + 1) - 1
    names = [f"e{e}" for e in range(edits + 1)]

    def read(state: Column, step: Column) -> Column:
        same = F.lit(0)
        for d in range(2 * edits + 1):
            same = same + F.when(F.get(x, step["at"] + (d - edits)) == step["char"], 1 << d).otherwise(0)
        new = [state["e0"].bitwiseAND(same)]
        for e in range(1, edits + 1):
            before = state[names[e - 1]]
            moved = before.bitwiseOR(F.shiftright(before, 1)).bitwiseOR(F.shiftleft(new[-1], 1))
            new.append(state[names[e]].bitwiseAND(same).bitwiseOR(moved).bitwiseAND(F.lit(band)))
        return F.struct(*[c.alias(n) for c, n in zip(new, names)])

    start = F.struct(*[F.lit(((1 << e + 1) - 1) << edits).alias(n) for e, n in enumerate(names)])
    steps = F.transform(y, lambda char, at: F.struct(char.alias("char"), at.alias("at")))
    beyond = F.size(x) - F.size(y) + edits
    last = F.aggregate(steps, start, read, lambda state: state[names[-1]])
    return F.when(beyond.between(0, 2 * edits), F.call_function("shiftright", last, beyond).bitwiseAND(F.lit(1)) == 1).otherwise(False)


def without_repeated_lines(docs: DataFrame, least: int = 20) -> DataFrame:
    """``docs`` with their texts less repeated lines, and n_lines (before) and n_removed.

    least: characters from which on lines are also compared by edits.
    """
    docs = docs.drop("n_lines", "n_removed")
    key = F.struct("doc_id", F.xxhash64("text").alias("hash"))
    lines = docs.select(key.alias("doc"), F.posexplode(F.split("text", "\n")).alias("no", "line"))
    lines = lines.select("doc", "no", F.trim("line").alias("line")).filter(F.col("line").rlike(r"(?U)\S")).select(
        F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b"), F.struct("doc", "no").alias("place"), "line")
    distinct = _distinct_lines(lines, least)
    gone = _alike_earlier(lines, distinct)
    repeated = distinct.select("a", "b", "n", "first").join(gone, ["a", "b"], "left").filter("n > 1 OR gone")
    removed = lines.select("a", "b", "place").join(repeated, ["a", "b"]).filter("gone OR place != first")
    removed = removed.groupBy("place.doc").agg(F.collect_set("place.no").alias("_removed"))
    joined = docs.join(removed, key == F.col("doc"), "left").drop("doc").withColumn("_lines", F.split("text", "\n"))
    cut = F.col("_lines")
    stay = F.array_except(F.sequence(F.lit(0), F.size(cut) - 1), "_removed")
    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(F.transform(stay, lambda no: F.get(cut, no)), "\n"))
    return joined.withColumns({"text": text, "n_lines": F.coalesce(F.size(cut), F.lit(0)), "n_removed": F.coalesce(F.size("_removed"), F.lit(0))}).drop("_removed", "_lines")


def _distinct_lines(lines: DataFrame, least: int) -> DataFrame:
    """Each different line once: its hashes a and b, count, first place, and segment keys (null below ``least`` characters)."""
    same, longer = (F.when(F.length("line") >= least, segment_keys(F.col("line"), 2, shorter)) for shorter in (0, 1))
    keys = lines.select("a", "b", "place", same.alias("same"), longer.alias("longer"))
    return staged(keys.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"), F.min("same").alias("same"),
                                             F.min("longer").alias("longer")), "distinct-lines")


def _meeting(index: DataFrame, probe: DataFrame) -> DataFrame:
    met = index.withColumnRenamed("a", "x").join(probe.withColumnRenamed("a", "y"), "key").filter("x != y")
    return met.select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y"))


def _alike_earlier(lines: DataFrame, distinct: DataFrame) -> DataFrame:
    """a, b and gone = true for the lines that are alike to another line with an earlier first place."""
    index = distinct.select("a", F.explode("same").alias("key"))
    probe = distinct.select("a", F.explode(F.concat("same", "longer")).alias("key"))
    crowded = staged(probe.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > CROWD).select("key"), "crowded-segments")
    pairs = _meeting(index.join(crowded, "key", "left_anti"), probe)
    crowd = staged(probe.join(crowded, "key", "left_semi").select("a").distinct(), "crowded-lines")
    fine = lines.join(crowd, "a", "left_semi").groupBy("a").agg(F.min("line").alias("line"))
    fine = staged(fine.select("a", segment_keys(F.col("line"), FINE, 0).alias("same"), segment_keys(F.col("line"), FINE, 1).alias("longer")), "fine-segments")
    finer = _meeting(fine.select("a", F.explode("same").alias("key")), fine.select("a", F.explode(F.concat("same", "longer")).alias("key")))
    pairs = staged(pairs.unionByName(finer).distinct(), "line-pairs")
    wanted = staged(pairs.select(F.explode(F.array("x", "y")).alias("a")).distinct(), "line-candidates")
    texts = lines.select("a", "b", "line").join(wanted, "a", "left_semi").groupBy("a", "b").agg(F.min("line").alias("line"))
    texts = texts.select("a", "b", F.split("line", "").alias("chars"), segment_keys(F.col("line"), FINE, 0).alias("same"),
                         segment_keys(F.col("line"), FINE, 1).alias("longer"))
    texts = staged(texts.join(distinct.select("a", "b", "first"), ["a", "b"]), "candidate-lines")
    line = F.struct("a", "b", "first", "chars", "same", "longer")
    met = pairs.repartition("x", "y").join(texts.select(F.col("a").alias("x"), line.alias("one")), "x").join(
        texts.select(F.col("a").alias("y"), line.alias("two")), "y")
    one, two = F.col("one"), F.col("two")
    close = F.arrays_overlap(one["same"], F.concat(two["same"], two["longer"])) | F.arrays_overlap(one["longer"], two["same"])
    alike = met.filter(F.when(close, within_edits(one["chars"], two["chars"], 1)).otherwise(False))
    later = F.when(F.col("one.first") > F.col("two.first"), F.col("one")).otherwise(F.col("two"))
    return alike.select(later["a"].alias("a"), later["b"].alias("b")).distinct().withColumn("gone", F.lit(True))
