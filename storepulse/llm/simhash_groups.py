"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

1. A text's three-word shingles, repeats included, are hashed to 64 bits each; a
   bit of the text's fingerprint is 1 if more than half of its shingles have it.
2. Documents with equal fingerprints form a class, and only one id of each class
   goes on, so copies are never compared.
3. Fingerprints are cut into ``BLOCKS`` blocks of bits. Two that differ in at most
   ``RADIUS`` bits agree in all blocks but ``RADIUS``, whichever these are. So every
   choice of the other blocks is a key, fingerprints are joined on equal keys, and
   the pairs are confirmed by their Hamming distance.
4. Where more than ``CROWD`` fingerprints share a key, they aren't paired. Each
   names itself and its neighbours at one bit instead, and those that name the same
   value are linked through the one with the smallest id. Two fingerprints name a
   common value exactly if they differ in two bits at most, and no value is named by
   more than 65, so this finds the same groups with work in proportion to the crowd.
5. Links are joined into connected components.

Edge cases: a text of one or two words is one shingle; a null text or one without
words has fingerprint 0 and is linked like any other. Rows without an id take the
component of their fingerprint but link nothing by themselves; rows with the same
id are one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from storepulse.operators.components import connected_components
from storepulse.session import materialize
from storepulse.sources import tables

SHINGLE = 3
SEED = 42
RADIUS = 2
BLOCKS = 5
CROWD = 32
BITS_AT_ONCE = 1 << 15


def shingle_hashes(text: bytes) -> np.ndarray:
    """XXH64 of every shingle of a text, its words lower-cased (A-Z) and joined by single spaces."""
    words = text.lower().split()  # on bytes, only ASCII letters and white space count
    if not words:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    size = min(SHINGLE, len(words))
    spans = zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())
    return np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in spans), np.uint64)


def fingerprint(hashes: np.ndarray) -> int:
    """The bits that more than half of ``hashes`` have, as a signed 64-bit integer."""
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BITS_AT_ONCE):
        ones += np.unpackbits(hashes[at:at + BITS_AT_ONCE, None].view(np.uint8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(np.int64)[0])


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary())
        prints = [fingerprint(shingle_hashes(text.as_py() or b"")) for text in texts]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def block_keys() -> list[int]:
    """For every choice of ``BLOCKS - RADIUS`` blocks, the mask of their bits."""
    edges = [64 * i // BLOCKS for i in range(BLOCKS + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [_signed(reduce(int.__or__, chosen)) for chosen in combinations(masks, BLOCKS - RADIUS)]


def close_links(prints: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Links ``(a, b)`` between ids that join all fingerprints within ``RADIUS`` bits of each other.

    ``prints`` has one row ``(id, fingerprint)`` for each fingerprint.
    """
    masked = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in block_keys()])
    keyed = prints.select("id", "fingerprint", F.posexplode(masked).alias("blocks", "bits"))
    company = keyed.groupBy("blocks", "bits").agg(F.count(F.lit(1)).alias("company")).where("company > 1")
    members = materialize(keyed.join(company, ["blocks", "bits"]), "shared-blocks")

    few = members.where(F.col("company") <= crowd).drop("company")
    apart = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    pairs = (few.join(few.select("blocks", "bits", F.col("id").alias("b"), F.col("fingerprint").alias("other")), ["blocks", "bits"])
             .where((F.col("id") < F.col("b")) & (apart <= RADIUS)).select(F.col("id").alias("a"), "b"))

    crowded = members.where(F.col("company") > crowd).select("id", "fingerprint").distinct()
    flips = [0, *(_signed(1 << i) for i in range(64))]
    named = crowded.select("id", F.explode(F.transform(F.lit(flips), lambda bit: F.col("fingerprint").bitwiseXOR(bit))).alias("value"))
    around = named.groupBy("value").agg(F.min("id").alias("a"), F.collect_set("id").alias("ids")).where(F.size("ids") > 1)
    return pairs.union(around.select("a", F.explode("ids").alias("b")).where("a <> b")).distinct()


def simhash_groups(documents: DataFrame) -> DataFrame:
    """``doc_id, fingerprint`` (a 64-bit integer) and ``component_id`` for every document; ids are whole numbers.

    ``component_id`` is the smallest id among the documents linked with it, directly or through others.
    """
    signed = materialize(documents.select(F.col("doc_id").cast("long"), "text")
                         .mapInArrow(_sign, "doc_id long, fingerprint long"), "fingerprints")
    prints = materialize(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    around = connected_components(close_links(prints.where("id is not null")))
    labels = (prints.join(around.withColumnRenamed("node", "id"), "id", "left")
              .select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    return signed.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate group of all ``documents``."""
    return simhash_groups(tables.load(spark, tables_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
