"""Near-duplicate documents by one-permutation MinHash and confirmed shingle similarity.

1. A text becomes the set of its distinct five-word shingles. Texts with equal
   sets form a class, and only one text of each class goes on.
2. One hash function deals a set's shingles to ``BINS`` bins, and each bin keeps
   its smallest hash. Empty bins borrow from a bin picked by a hash of their own
   number (optimal densification), the same one in every text.
3. Groups of ``ROWS`` bins form bands; texts that agree in a band share a bucket.
   A bucket's centre is its member with the most company in all buckets, and
   candidates are the pairs of centre and member: a star, not all pairs.
4. Candidates are confirmed on their full sets. A member that is still apart from
   its centre afterwards is compared with the other members around that centre, in
   blocks of bounded size, so no link between members is lost.
5. Links are joined into connected components.

With 5 rows and 25 bands, a pair at the threshold of 0.85 misses every bucket
with probability below one in a million.

Edge cases: a text of one to four words is one shingle; a text without words, or
null, is linked with nothing. Removal tells rows apart by id and text, so ids may
be null or used twice; of rows that repeat both it keeps one, except rows with
neither an id nor words, which all stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.rows import row_name, short_name, without_rows
from storepulse.llm.words import Words, mix, run_hashes, slices, split_words
from storepulse.operators.components import connected_components
from storepulse.session import materialize
from storepulse.sources import tables

SHINGLE = 5
SIMILARITY_PERCENT = 85
BANDS, ROWS = 25, 5
BINS = BANDS * ROWS
BLOCK_SHINGLES = 500_000


def shingle_sets(words: Words) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    shingles = run_hashes(words.hashes, SHINGLE)
    sets = []
    for a, b in zip(words.first.tolist(), words.first[1:].tolist()):
        sets.append(np.unique(shingles[a:b - SHINGLE + 1]) if b - a >= SHINGLE else run_hashes(words.hashes[a:b], b - a) if b > a
                    else shingles[:0])
    return sets


def _donors() -> np.ndarray:
    """For each bin (row) the bins to borrow from, in the order they are asked."""
    asked = np.arange(BINS, dtype=np.uint64)[:, None] * np.uint64(1 << 20) + np.arange(1, 20 * BINS, dtype=np.uint64)
    return (mix(asked) % np.uint64(BINS)).astype(int)


_DONORS = _donors()


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash in each bin of a sorted, non-empty set; bins are equal ranges of hashes."""
    width = (1 << 64) // BINS + 1
    edges = np.array([i * width for i in range(BINS)], np.uint64)
    at = np.searchsorted(shingles, edges)
    least = shingles[np.minimum(at, len(shingles) - 1)]
    full = np.diff(np.append(at, len(shingles))) > 0
    empty, turn = np.flatnonzero(~full), 0
    while len(empty) and turn < _DONORS.shape[1]:
        donor = _DONORS[empty, turn]
        lends = full[donor]
        least[empty[lends]] = least[donor[lends]]
        empty, turn = empty[~lends], turn + 1
    return least


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One hash for each band of each signature (row)."""
    keys = np.zeros((len(signatures), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for row in range(ROWS):
        keys = mix(keys * np.uint64(31) + signatures[:, row * BANDS:(row + 1) * BANDS])
    return keys


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            sets = shingle_sets(split_words(part.column("text"), lower=True))
            filled = [s if len(s) else np.zeros(1, np.uint64) for s in sets]
            keys = band_keys(np.stack([signature(s) for s in filled])).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                 pa.array(np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * BANDS, pa.int32()), pa.array(keys.reshape(-1)))],
                ["doc_id", "n_shingles", "sum_a", "sum_b", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            sets = shingle_sets(split_words(part.column("text"), lower=True))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([s.tobytes() for s in sets], pa.binary())], ["id", "shingles"])


def similar(shared, size_a, size_b):
    """Whether intersection over union reaches the threshold, in whole numbers."""
    return 100 * shared >= SIMILARITY_PERCENT * (size_a + size_b - shared)


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for one, two in zip(batch.column("center_set"), batch.column("member_set")):
            a, b = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(two.as_buffer(), np.uint64)
            shared = int((a[np.minimum(np.searchsorted(a, b), len(a) - 1)] == b).sum())
            linked.append(similar(shared, len(a), len(b)))
        yield pa.RecordBatch.from_arrays([batch.column("center"), batch.column("member"), pa.array(linked, pa.bool_())],
                                         ["center", "member", "linked"])


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the members of two blocks, at most one from a member to each other component."""
    for batch in batches:
        for row in batch.to_pylist():
            others = row["others"]
            sets = [np.frombuffer(m["shingles"], np.uint64) for m in others]
            sizes = np.array([len(s) for s in sets])
            order = np.argsort(np.concatenate(sets), kind="stable")
            hashes, owner = np.concatenate(sets)[order], np.repeat(np.arange(len(sets)), sizes)[order]
            ids, groups = np.array([m["id"] for m in others]), np.array([m["component"] for m in others])
            found = []
            for member in row["apart"]:
                own = np.frombuffer(member["shingles"], np.uint64)
                low, high = np.searchsorted(hashes, own), np.searchsorted(hashes, own, "right")
                steps = np.repeat(low - np.cumsum(high - low) + (high - low), high - low) + np.arange((high - low).sum())
                shared = np.bincount(owner[steps], minlength=len(sets))
                links = np.flatnonzero(similar(shared, len(own), sizes) & (groups != member["component"]))
                _, first = np.unique(groups[links], return_index=True)
                found += [(member["id"], int(i)) for i in ids[links[first]]]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["a", "b"])


def _stars(classes: DataFrame) -> DataFrame:
    """Candidate pairs ``(center, member)`` from the buckets of ``(id, bands)``."""
    buckets = classes.select("id", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("company")).where("company > 1")
    members = materialize(buckets.join(shared, "bucket"), "buckets")
    company = members.groupBy("id").agg(F.sum("company").alias("company"))
    centers = (members.select("bucket", "id").join(company, "id").groupBy("bucket")
               .agg(F.max(F.struct("company", (-F.col("id")).alias("least"))).alias("top"))
               .select("bucket", (-F.col("top.least")).alias("center")))
    return members.join(centers, "bucket").where("id <> center").select("center", F.col("id").alias("member")).distinct()


def _links_between_members(stars: DataFrame, sets: DataFrame, component: DataFrame) -> DataFrame:
    """Links ``(a, b)`` of members still apart from their centre with any other member around it."""
    placed = (stars.select("center", "member").join(component.toDF("member", "component"), "member", "left")
              .join(component.toDF("center", "center_component"), "center", "left")
              .select("center", F.col("member").alias("id"), F.coalesce("component", "member").alias("component"),
                      (F.coalesce("component", "member") != F.coalesce("center_component", "center")).alias("apart")))
    placed = materialize(placed, "members-apart")
    # Members are dealt to blocks before their sets join them, so that no task holds all sets around one centre.
    members = placed.join(placed.where("apart").select("center").distinct(), "center", "left_semi")
    total = (members.join(sets.select("id", F.length("shingles").alias("bytes")), "id").groupBy("center")
             .agg(F.ceil(F.sum("bytes") / (8 * BLOCK_SHINGLES)).alias("blocks")))
    one = F.struct("id", "component", "shingles")
    dealt = (members.join(total, "center").withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).drop("blocks")
             .join(sets, "id"))
    blocks = dealt.groupBy("center", "block").agg(F.collect_list(one).alias("others"))
    apart = dealt.where("apart").groupBy("center", "block").agg(F.collect_list(one).alias("apart")).drop("block")
    return apart.join(blocks, "center").select("apart", "others").mapInArrow(_compare_blocks, "a long, b long")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document; ids are whole numbers.

    ``component_id`` is the smallest id among the documents linked with it, directly or
    through others; ``kept`` marks that one.
    """
    same_set = ["n_shingles", "sum_a", "sum_b"]
    signed = materialize(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _sign, "doc_id long, n_shingles long, sum_a long, sum_b long, bands array<long>"), "signatures")
    with_words = signed.where("n_shingles > 0 and doc_id is not null")
    classes = materialize(with_words.groupBy(*same_set).agg(F.min("doc_id").alias("id")), "classes")
    chosen = with_words.select(F.col("doc_id").alias("id"), "bands").join(classes.select("id"), "id")
    stars = materialize(_stars(chosen.dropDuplicates(["id"])), "stars")
    compared = stars.select(F.explode(F.array("center", "member")).alias("id")).distinct()
    sets = materialize(documents.select(F.col("doc_id").cast("long"), "text")
                       .join(compared, F.col("doc_id") == F.col("id"), "left_semi")
                       .mapInArrow(_sets, "id long, shingles binary").dropDuplicates(["id"]), "shingle-sets")
    checked = materialize(stars.join(sets.toDF("member", "member_set"), "member").join(sets.toDF("center", "center_set"), "center")
                          .mapInArrow(_confirm, "center long, member long, linked boolean"), "checked-stars")
    links = checked.where("linked").select(F.col("center").alias("a"), F.col("member").alias("b"))
    around = connected_components(links)
    more = materialize(_links_between_members(checked, sets, around), "member-links")
    if not more.isEmpty():
        around = connected_components(around.toDF("a", "b").union(more).union(links))
    labels = classes.join(around.withColumnRenamed("node", "id"), "id", "left").select(*same_set, F.coalesce("component", "id").alias("label"))
    return (signed.join(labels, same_set, "left")
            .select("doc_id", "n_shingles", F.coalesce("label", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each group of near-duplicates, the one with the smallest id.

    Groups need whole numbers as ids, so rows go by their short names here. The few
    different rows that share one are left out of the comparison and stay.
    """
    other = row_name()["b"]
    ids = materialize(documents.groupBy(short_name().alias("row")).agg(
        F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("n"), (F.min(other) < F.max(other)).alias("shared")), "row-ids")
    texts = documents.select(short_name().alias("doc_id"), "text")
    shared = ids.where("shared").select(F.col("row").alias("doc_id"))
    if not shared.isEmpty():
        texts = texts.join(shared, "doc_id", "left_anti")
    groups = near_duplicates(texts).select(F.col("doc_id").alias("row"), "n_shingles", "component_id").distinct()
    rows = materialize(ids.drop("shared").join(groups, "row"), "named-rows")
    first = (rows.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull().alias("nameless"), "id", "row")).alias("first"))
             .select("first.row"))
    kept = without_rows(documents, rows.join(first, "row", "left_anti").select(F.col("row").alias("doc_id")), short_name())
    repeated = materialize(rows.join(first, "row", "left_semi").where("n > 1 and (id is not null or n_shingles > 0)")
                           .select(F.col("row").alias("doc_id")), "repeated-rows")
    if repeated.isEmpty():
        return kept
    once = (documents.withColumn("__row", short_name()).join(repeated.toDF("__row"), "__row", "left_semi")
            .dropDuplicates(["__row"]).select(*documents.columns))
    return without_rows(kept, repeated, short_name()).unionByName(once)


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``."""
    return near_duplicates(tables.load(spark, tables_dir, "documents"))
