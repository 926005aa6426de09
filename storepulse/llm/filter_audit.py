"""How text filters overlap: what each removes in every order, and its fair share.

Filters, each with a letter, and what fails them:

* A - fewer than 200 words;
* B - fewer than half of the words are distinct (case counts);
* C - more than 2% of the characters are capital letters A-Z;
* D - holds one of the characters ``#$%&*|``;
* E - the same text as a document with a smaller id, whether that one stays or not.

Every document has a set of failed filters, so each part of the corpus (a source)
is described by at most 32 counts. From them follows, for each of the 32
coalitions of filters, how many documents they remove together. What a filter
removes at some step of some order is the difference between two coalitions.

A filter's Shapley value is its mean removal over all orders. It is found as the
solution of a least-squares problem: an additive value for each filter that fits
all coalitions' removals, weighted by the Shapley kernel, and adds up to what all
filters remove. The normal equations are solved once, in exact fractions, for any
removals; the solution is a table of whole numbers that Spark applies to each part.

Edge cases: a null text is an empty one; a null source is the part with the empty
name; documents without a label are neither good nor toxic; documents without an id
count as copies of those that have one. Of rows with the same id and text, one
is the first and the others are copies. A document labelled more than once is good or
toxic if one of its labels says so. An empty table gives no rows.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.session import materialize
from storepulse.sources import tables

FILTERS = "ABCDE"
ALL = (1 << len(FILTERS)) - 1
COPY = 1 << FILTERS.index("E")

LEAST_WORDS = 200
DISTINCT_PERCENT = 50
CAPITALS_PERCENT = 2
SYMBOLS = r"[#$%&*|]"
SPACES = r"[\x20\x09-\x0D]+"


def failed_by_text(text: Column) -> Column:
    """The filters A to D that a text fails, as the sum of 1, 2, 4 and 8."""
    words = F.array_remove(F.split(text, SPACES), "")
    n = F.size(words)
    conditions = [n < LEAST_WORDS,
                  100 * F.size(F.array_distinct(words)) < DISTINCT_PERCENT * n,
                  100 * F.regexp_count(text, F.lit("[A-Z]")) > CAPITALS_PERCENT * F.length(text),
                  text.rlike(SYMBOLS)]
    return sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(conditions)), F.lit(0)).cast("int")


def shapley_weights(players: int = len(FILTERS)) -> list[list[Fraction]]:
    """For each player the weight of every coalition's value in its Shapley value.

    Solves ``min sum k(S) (v(S) - sum of x over S)^2`` with ``sum of x = v(all)``
    for every unit vector ``v`` at once; ``k`` is the Shapley kernel.
    """
    coalitions = range(1 << players)
    everyone = len(coalitions) - 1

    def kernel(s: int) -> Fraction:
        size = s.bit_count()
        return Fraction(players - 1, comb(players, size) * size * (players - size)) if 0 < size < players else Fraction(0)

    # One row for each player and one for the constraint; unknowns, then the right-hand side of each coalition.
    rows = [[sum((kernel(s) for s in coalitions if s >> i & 1 and s >> j & 1), Fraction(0)) for j in range(players)] + [Fraction(1)]
            + [kernel(s) * (s >> i & 1) for s in coalitions] for i in range(players)]
    rows.append([Fraction(1)] * players + [Fraction(0)] + [Fraction(s == everyone) for s in coalitions])
    for at in range(players + 1):
        pivot = next(r for r in range(at, players + 1) if rows[r][at])
        rows[at], rows[pivot] = rows[pivot], rows[at]
        rows[at] = [x / rows[at][at] for x in rows[at]]
        for r in range(players + 1):
            if r != at:
                rows[r] = [x - rows[r][at] * y for x, y in zip(rows[r], rows[at])]
    return [row[players + 1:] for row in rows[:players]]


def failure_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by ``part`` and set of ``failed`` filters: their number ``n`` and how many are ``good`` and ``toxic``."""
    text = F.coalesce("text", F.lit(""))
    known = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    judged = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), failed_by_text(text).alias("failed"),
                              F.unhex(F.sha2(text, 256)).alias("digest"))
    judged = materialize(judged.join(known, F.col("doc_id") == F.col("labelled"), "left")
                         .select("doc_id", "part", "failed", "digest", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic"))),
                         "judged-documents")
    about = ["part", "failed", "good", "toxic"]
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", *about)).alias("first")
    firsts = judged.groupBy("digest").agg(first).select(*(f"first.{c}" for c in about)).groupBy(*about).agg(F.count(F.lit(1)).alias("n"))
    everything = judged.groupBy(*about).agg(F.count(F.lit(1)).alias("n"))
    # All documents count as copies, and the first one of each text is taken back.
    as_copy = F.col("failed").bitwiseOR(F.lit(COPY))
    moved = (everything.withColumn("failed", as_copy).union(firsts)
             .union(firsts.withColumns({"failed": as_copy, "n": -F.col("n")})))
    return moved.groupBy("part", "failed").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"),
                                               F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """For every part, order of the filters and step, what the filter of that step does.

    ``kept`` documents after the step, ``removed`` by it, ``redundant`` (they fail the
    filter but went earlier), ``unique_fails`` (they fail no other filter), ``good_lost``
    and ``toxic_lost`` (removed documents with these labels) and ``shapley``, the
    filter's removals summed over all orders.
    """
    cells = F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells")

    def removals(count: str) -> Column:
        """What each coalition of filters removes together, by its number."""
        return F.transform(F.sequence(F.lit(0), F.lit(ALL)), lambda coalition: F.aggregate(
            "cells", F.lit(0).cast("long"), lambda total, cell: total + F.when(
                cell["failed"].bitwiseAND(coalition) != 0, cell[count]).otherwise(0)))

    orders = factorial(len(FILTERS))
    shares = [sum((F.lit(int(orders * weight)) * F.get("removes", F.lit(s)) for s, weight in enumerate(row) if weight), F.lit(0))
              for row in shapley_weights()]
    parts = (failure_counts(documents, labels).groupBy("part").agg(cells, F.sum("n").alias("total"))
             .select("part", "total", removals("n").alias("removes"), removals("good").alias("removes_good"),
                     removals("toxic").alias("removes_toxic"))
             .withColumn("shares", F.array(*shares)))

    steps = (parts.withColumn("filter_order", F.explode(F.lit(["".join(p) for p in permutations(FILTERS)])))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS))))))
    steps = steps.withColumn("place", F.instr(F.lit(FILTERS), F.substr("filter_order", "step", F.lit(1))) - 1)
    earlier = F.substr("filter_order", F.lit(1), F.col("step") - 1)
    steps = steps.withColumns({
        "own": F.get(F.lit([1 << i for i in range(len(FILTERS))]), F.col("place")),
        "before": sum((F.when(F.contains(earlier, F.lit(x)), 1 << i).otherwise(0) for i, x in enumerate(FILTERS)), F.lit(0))})
    after = F.col("before").bitwiseOR(F.col("own"))
    removed = F.get("removes", after) - F.get("removes", F.col("before"))
    return steps.select(
        "part", "filter_order", "step", (F.col("total") - F.get("removes", after)).alias("kept"), removed.alias("removed"),
        (F.get("removes", F.col("own")) - removed).alias("redundant"),
        (F.get("removes", F.lit(ALL)) - F.get("removes", F.lit(ALL) - F.col("own"))).alias("unique_fails"),
        (F.get("removes_good", after) - F.get("removes_good", F.col("before"))).alias("good_lost"),
        (F.get("removes_toxic", after) - F.get("removes_toxic", F.col("before"))).alias("toxic_lost"),
        F.get("shares", F.col("place")).alias("shapley"))


def corpus_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five filters on all ``documents``, for each source, order and step."""
    return audit_filters(tables.load(spark, tables_dir, "documents"), tables.load(spark, tables_dir, "labels"))
