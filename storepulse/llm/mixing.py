"""Mixing the sources of a corpus to target weights by Pareto order sampling.

Every source has a target number of words. A source whose target is ``r``
times its size gives ``floor(r)`` certain copies of each document; the rest of
its target is filled with one further copy of some documents. Those are drawn
by Pareto order sampling: a document with uniform number ``u`` and inclusion
probability ``p`` ranks by ``(u / (1 - u)) / (p / (1 - p))``, and the lowest
ranks are taken until the words are used up. From there on, documents that no
longer fit are passed over and the others are taken in rank order, until none
of those left fits the gap.

``u`` is a hash of the document's id and text, so a rerun draws the same mix
on any number of executors. No source is ever sorted as a whole: ranks fall
into fixed bins, bins are summed, and only the bin in which the words run out
is cut into as many bins again. Rows are looked at one by one only in the last of
those, one in 16 million of a source. The gap is smaller than one document, and of
each size only as many documents are looked at as could fill it.

Edge cases: a null or blank text has size 0 and takes no words; a null source
is a source of its own; rows equal in all columns are drawn or left together;
an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.session import materialize
from storepulse.sources import tables

MAX_COPIES = 3
WEIGHTS = (1, 2, 3)
RANK_BINS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """Target words per source, from one row ``(source, source_size)`` for each source.

    Sources in code-point order, null last, weigh ``weights`` in turn and share the
    total size of all sources. A target stops at ``max_copies`` times its source's
    size, and what is cut off is shared again by weight. Taken in order of
    ``cap / weight``, a source is capped exactly if its fair share of what the
    sources before it left over reaches its cap, so one pass finds the end state.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    tightest = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = tightest.rowsBetween(Window.unboundedPreceding, -1)
    onward = tightest.rowsBetween(0, Window.unboundedFollowing)
    everything = tightest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    return (sizes
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn))
            .withColumn("cap", F.col("source_size") * max_copies)
            .withColumn("level", (F.sum("source_size").over(everything)
                                  - F.coalesce(F.sum("cap").over(before), F.lit(0)))
                        / F.sum("weight").over(onward))
            .withColumn("capped", F.col("cap") <= F.col("level") * F.col("weight"))
            .withColumn("level", F.min(F.when(~F.col("capped"), F.struct(F.col("cap") / F.col("weight"), "level")))
                        .over(everything)["level"])
            .select("source", "source_size",
                    F.when(F.col("capped"), F.col("cap").cast("double"))
                    .otherwise(F.col("level") * F.col("weight")).alias("target")))


def _last_bin(rows: DataFrame, place: Column, wanted: str) -> DataFrame:
    """The bin of each source in which its ``wanted`` words run out, and the words left for it (``room``)."""
    upto = Window.partitionBy("source").orderBy("bin")
    return (rows.groupBy("source", place.alias("bin")).agg(F.sum("size").alias("words"), F.first(wanted).alias("wanted"))
            .withColumn("room", F.col("wanted") - F.sum("words").over(upto) + F.col("words"))
            .where("room >= 0 and room < words")
            .select(F.col("source").alias("bin_source"), F.col("bin").alias("last_bin"), "room"))


def _first_bins(rows: DataFrame, place: Column) -> DataFrame:
    """Of each source and size, the rows in the first bins that could fill the source's ``gap``."""
    earlier = Window.partitionBy("source", "words").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    near = (rows.groupBy("source", "words", place.alias("bin")).agg(F.sum("size").alias("used"), F.first("gap").alias("gap"))
            .withColumn("before", F.coalesce(F.sum("used").over(earlier), F.lit(0))).where("before <= gap")
            .select(F.col("source").alias("near_source"), F.col("words").alias("near_words"), F.col("bin").alias("near_bin")))
    return rows.join(near, F.col("source").eqNullSafe(F.col("near_source")) & (F.col("words") == F.col("near_words"))
                     & (place == F.col("near_bin")), "left_semi")


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES,
                seed: int = 17) -> DataFrame:
    """All ``documents`` without their text, with the words the mix takes from each.

    Adds ``size``, ``source_size``, ``target`` (of the source), ``copies`` and
    ``taken`` (``copies * size``, at most ``max_copies`` times the size), and
    ``text_key``, a hash of id and text to join the texts back by.
    """
    key = F.xxhash64(F.lit(seed), "doc_id", "text")
    docs = materialize(documents.select("doc_id", "source", word_count("text").alias("size"),
                                        key.alias("text_key"))
                       .withColumn("words", F.sum("size").over(Window.partitionBy("source", "text_key"))), "mix-sizes")
    sources = materialize(source_targets(docs.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_copies)
               .withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
               .withColumn("whole", F.floor(F.col("rate") + 1e-12))
               .withColumn("share", F.greatest(F.col("rate") - F.col("whole"), F.lit(0.0)))
               .withColumn("wanted", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)))
               .withColumnRenamed("source", "of_source"), "mix-targets")
    same_source = F.col("source").eqNullSafe(F.col("of_source"))
    u = (F.shiftrightunsigned("text_key", 11) + 0.5) / float(1 << 53)
    odds = F.try_divide(F.col("share"), 1 - F.col("share"))
    ranked = (docs.join(sources, same_source)
              .withColumn("rank", F.try_divide(u / (1 - u), odds))
              .withColumn("place", F.floor(RANK_BINS * RANK_BINS * F.col("rank") / (1 + F.col("rank")))))
    coarse, fine = F.floor(F.col("place") / RANK_BINS), F.col("place")

    # Where each source's wanted words run out: first among the coarse bins, then within that one.
    sized = ranked.where("rank is not null and size > 0")
    same_bin = F.col("source").eqNullSafe(F.col("bin_source"))
    ending = sized.join(_last_bin(sized, coarse, "wanted"), same_bin & (coarse == F.col("last_bin")))
    last_bin = materialize(_last_bin(ending, fine, "room"), "mix-last-bins")
    placed = ranked.join(last_bin, same_bin, "left")
    inside = Window.partitionBy("source").orderBy("rank").rangeBetween(Window.unboundedPreceding, 0)
    edge = (placed.where("place = last_bin and size > 0")
            .select("source", "rank", "size", "room", F.sum("size").over(inside).alias("upto")))
    cut = materialize(edge.groupBy("source").agg(
               F.max(F.when(F.col("upto") <= F.col("room"), F.col("rank"))).alias("last_rank"),
               (F.first("room") - F.coalesce(F.max(F.when(F.col("upto") <= F.col("room"), F.col("upto"))), F.lit(0)))
               .alias("gap"))
           .select(F.col("source").alias("cut_source"), "last_rank", "gap"), "mix-cuts")
    drawn = (F.col("rank").isNotNull() & (F.col("size") > 0)
             & (F.col("last_bin").isNull() | (F.col("place") < F.col("last_bin"))
                | ((F.col("place") == F.col("last_bin")) & F.coalesce(F.col("rank") <= F.col("last_rank"), F.lit(False)))))
    chosen = (placed.join(cut, F.col("source").eqNullSafe(F.col("cut_source")), "left")
              .withColumn("drawn", drawn))

    # Fill the gap in rank order. A document is passed over if an earlier one of at most its size was.
    left = chosen.where("not drawn and rank is not null and size > 0 and words <= gap")
    fillers = (_first_bins(_first_bins(left, coarse), fine)
               .groupBy("source").agg(F.sort_array(F.collect_set(F.struct("rank", "words"))).alias("next"), F.first("gap").alias("gap")))
    filled = F.aggregate(
        "next", F.struct(F.col("gap").alias("gap"), F.lit((1 << 63) - 1).alias("least"),
                         F.array().cast("array<struct<rank:double,words:bigint>>").alias("passed")),
        lambda done, doc: F.when(doc["words"] <= done["gap"], F.struct(
            (done["gap"] - doc["words"]).alias("gap"), done["least"].alias("least"), done["passed"].alias("passed")))
        .when(doc["words"] < done["least"], F.struct(
            done["gap"].alias("gap"), doc["words"].alias("least"), F.array_append(done["passed"], doc).alias("passed")))
        .otherwise(done))
    closing = fillers.select(F.col("source").alias("end_source"), filled["passed"].alias("passed"))
    closes = F.col("source").eqNullSafe(F.col("end_source"))
    fills = (F.col("rank").isNotNull() & (F.col("words") <= F.col("gap"))
             & ~F.exists("passed", lambda doc: (doc["rank"] <= F.col("rank")) & (doc["words"] <= F.col("words"))))
    return (chosen.join(closing, closes, "left")
            .withColumn("copies", F.when(F.col("size") > 0, F.col("whole")
                                         + (F.col("drawn") | F.coalesce(fills, F.lit(False))).cast("long"))
                        .otherwise(F.lit(0)).cast("long"))
            .select("doc_id", "source", "size", F.col("source_size").cast("long"), "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken"), "text_key"))


def mix_documents(documents: DataFrame, seed: int = 17, **options) -> DataFrame:
    """``documents`` the mix takes, with all their columns and ``copies``, the times each is to be used."""
    names = documents.columns
    keyed = documents.withColumn("__key", F.xxhash64(F.lit(seed), "doc_id", "text"))
    taken = (mix_sources(documents, seed=seed, **options).where("copies > 0")
             .groupBy(F.col("text_key").alias("__key")).agg(F.max("copies").alias("__copies")))
    return keyed.join(taken, "__key").select(*names, F.col("__copies").alias("copies"))


def corpus_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all ``documents`` takes from each, by source weights 1, 2, 3 in turn."""
    return mix_sources(tables.load(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source")
