"""Near-duplicate documents by MinHash with tensored banding.

Two documents are linked when their sets of word shingles have a Jaccard similarity of at
least ``similarity``.  Candidates come from hash tables, each keyed by several minhashes.
Instead of drawing new minhashes for each table, two collections of short keys are drawn, and
every pair of a key from the one and a key from the other is a table: 81 tables from 18 short
keys.  A pair at similarity 0.8 shares no table with probability 0.003, one at 0.9 practically
never.  Where longer keys are needed too, both steps together miss at most 0.006 at 0.8.

* Documents with the same shingle set are linked at once and represented by the smallest id.
* In each bucket the members are compared with one leader, not with each other.  So a bucket
  of any size costs as many comparisons as it has members.
* Documents in buckets that still hold several components get longer keys, a sketch of one bit
  per minhash and a bitmap of their shingles.  These keep texts apart that merely share a common
  passage, so that only documents of different components that are most likely linked are
  compared in pairs.
* Every link is confirmed on the full shingle sets.

Lower-casing touches A-Z only and white space separates words.  A text with fewer words than
a shingle is one shingle; a text without words, or null, is linked with nothing.  Rows
without an id are linked with nothing and kept.  Rows that repeat an id share its component.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm.components import connected_components
from churnlake.llm.tables import read_documents, stored
from churnlake.llm.words import mix, shingles, text_bytes, word_hashes
from churnlake.operators.heavy_keys import HEAVY_SHARE, join_heavy_apart

CHUNK = 2048
SIGNATURES = "doc_id long, n_shingles long, set_hash binary, left_keys array<long>, right_keys array<long>, sketch array<long>, bitmap array<long>"


class Keys:
    """Two collections of ``collection`` short keys, each a hash of ``length`` minhashes."""

    def __init__(self, collection: int, length: int):
        self.collection, self.length = collection, length
        random = np.random.default_rng(20240229)
        shape = (2 * collection * length, 1)
        self.factors = random.integers(0, 1 << 31, shape, np.uint32) * np.uint32(2) + np.uint32(1)
        self.offsets = random.integers(0, 1 << 32, shape, np.uint32)
        self.sketch_longs = shape[0] // 64

    def of(self, shingle_set: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The short keys of both collections in a row, and the lowest bit of each minhash."""
        least = np.full(len(self.factors), np.iinfo(np.uint32).max, np.uint32)
        values = (shingle_set >> np.uint64(32)).astype(np.uint32)
        for start in range(0, len(values), CHUNK):
            hashed = values[start : start + CHUNK] * self.factors + self.offsets
            np.minimum(least, hashed.min(axis=1), out=least)
        keys = np.zeros(2 * self.collection, np.uint64)
        for column in least.reshape(-1, self.length).T:
            keys = mix(keys + column)
        bits = np.packbits((least & np.uint32(1)).astype(np.uint8))
        return keys.view(np.int64), bits[: self.sketch_longs * 8].view(np.int64)


def most_different_bits(bits: int, similarity: int) -> int:
    """Sketch bits in which documents of a similarity differ, exceeded once in 4,000 pairs."""
    share = (100 - similarity) / 200
    return math.ceil(bits * share + 3.5 * math.sqrt(bits * share * (1 - share)))


# Chance to share a table at similarity 0.8 and 0.5: 0.997 and 0.49; for the long keys 0.998
# and 0.09.
SHORT, LONG = Keys(9, 3), Keys(22, 6)
# Bits that the shingles of a document set, a bound for what two documents can share.
BITMAP_LONGS = 32


def signatures(docs: DataFrame, width: int, family: Keys) -> DataFrame:
    """Set size, set hash and short keys of each document."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, hashes, keys, sketches, bitmaps = [], [], [], [], []
            for text in text_bytes(batch.column("text")):
                found = shingles(word_hashes(text), width)
                sizes.append(len(found))
                hashes.append(blake2b(found.tobytes(), digest_size=16).digest())
                short_keys, sketch = family.of(found)
                keys.append(short_keys)
                sketches.append(sketch)
                bitmap = np.zeros(64 * BITMAP_LONGS, bool)
                bitmap[found % np.uint64(len(bitmap))] = True
                bitmaps.append(np.packbits(bitmap).view(np.int64))
            both = np.array(keys, np.int64).reshape(-1, 2, family.collection)
            offsets = np.arange(len(sizes) + 1, dtype=np.int32) * family.collection
            lists = [pa.ListArray.from_arrays(offsets, both[:, side].ravel()) for side in (0, 1)]
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(hashes, pa.binary()), *lists]
            columns.append(pa.array(sketches, pa.list_(pa.int64())))
            columns.append(pa.array(bitmaps, pa.list_(pa.int64())))
            names = ["doc_id", "n_shingles", "set_hash", "left_keys", "right_keys", "sketch", "bitmap"]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, SIGNATURES)


def bucket_members(sets: DataFrame) -> DataFrame:
    """``bucket`` for every table and row of ``sets``, with its other columns."""
    others = [c for c in sets.columns if c not in ("left_keys", "right_keys")]
    # A row becomes many, so small partitions must not be joined before.
    spread = sets.repartition(int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions")), "doc_id")
    left = spread.select(*others, "right_keys", F.posexplode("left_keys").alias("i", "left_key"))
    both = left.select(*others, "i", "left_key", F.posexplode("right_keys").alias("j", "right_key"))
    return both.select(F.xxhash64("i", "left_key", "j", "right_key").alias("bucket"), *others)


def confirmed(pairs: DataFrame, docs: DataFrame, width: int, similarity: int) -> DataFrame:
    """The ``pairs`` (``a, b``) whose full shingle sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, first_set = None, None
        for batch in batches:
            links = []
            for a, b in zip(text_bytes(batch.column("text_a")), text_bytes(batch.column("text_b")), strict=True):
                if a != last:
                    last, first_set = a, shingles(word_hashes(a), width)
                second_set = shingles(word_hashes(b), width)
                shared = len(np.intersect1d(first_set, second_set, assume_unique=True))
                links.append(100 * shared >= similarity * (len(first_set) + len(second_set) - shared) > 0)
            yield batch.select(["a", "b"]).filter(pa.array(links, pa.bool_()))

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    # Renamed after the joins only, so that both can read one exchange of the texts.
    with_both = (
        pairs.join(texts.alias("second"), F.col("b") == F.col("second.id"))
        .join(texts.alias("first"), F.col("a") == F.col("first.id"))
        .select("a", "b", F.col("first.text").alias("text_a"), F.col("second.text").alias("text_b"))
    )
    return with_both.mapInArrow(compare, "a long, b long").distinct()


def links_across(docs: DataFrame, components: DataFrame, width: int, similarity: int) -> DataFrame:
    """Links (``a, b``) between documents of different ``components`` (``doc_id, component``).

    Two documents share a table when a key of each collection agrees; they meet at their first
    equal left key only.  Their sizes, sketches and bitmaps tell most pairs apart that aren't
    similar enough.
    """
    bits = F.aggregate("bitmap", F.lit(0), lambda total, part: total + F.bit_count(part)).alias("bits")
    signed = signatures(docs, width, LONG).drop("set_hash").select("*", bits).join(components, "doc_id")
    keyed = stored(signed.select("*", F.posexplode("left_keys").alias("place", "key")), "long_keys")
    one, two = keyed.alias("one"), keyed.alias("two")

    def bits_of(column: str, longs: int, compare: Callable[[Column, Column], Column]) -> Column:
        return sum(F.bit_count(compare(F.col(f"one.{column}")[i], F.col(f"two.{column}")[i])) for i in range(longs))

    small, large = F.least("one.n_shingles", "two.n_shingles"), F.greatest("one.n_shingles", "two.n_shingles")
    different = bits_of("sketch", LONG.sketch_longs, Column.bitwiseXOR)
    # Each bit that only one has stands for a shingle that only this one has.
    both = bits_of("bitmap", BITMAP_LONGS, Column.bitwiseAND)
    most_shared = F.least(*(F.col(f"{side}.n_shingles") - F.col(f"{side}.bits") + both for side in ("one", "two")))
    # Keys of different places come from different hash functions and don't meet by chance.
    before = [F.slice(f"{side}.left_keys", F.lit(1), F.col("one.place")) for side in ("one", "two")]
    pairs = one.join(
        two,
        (F.col("one.place") == F.col("two.place"))
        & (F.col("one.key") == F.col("two.key"))
        & (F.col("one.component") < F.col("two.component"))
        & (100 * small >= similarity * large)
        & (different <= most_different_bits(64 * LONG.sketch_longs, similarity))
        & (100 * most_shared >= similarity * (small + large - most_shared))
        & F.arrays_overlap("one.right_keys", "two.right_keys")
        & ~F.arrays_overlap(*before),
    )
    pairs = pairs.select(F.least("one.doc_id", "two.doc_id").alias("a"), F.greatest("one.doc_id", "two.doc_id").alias("b"))
    return confirmed(stored(pairs.distinct(), "pairs_across"), docs, width, similarity)


def near_duplicate_components(docs: DataFrame, width: int = 5, similarity: int = 80) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_shingles, component_id, kept``.

    ``similarity`` is a percentage.  ``component_id`` is the smallest id reachable over links,
    and ``kept`` marks the documents that have it.
    """
    signed = stored(signatures(docs, width, SHORT).drop("sketch", "bitmap"), "signatures")
    filled = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = filled.groupBy("set_hash").agg(F.min("doc_id").alias("member"), F.count("*").alias("copies"))
    classes = stored(classes, "classes")
    heavy = classes.where(F.col("copies") > HEAVY_SHARE * signed.count()).select("set_hash")
    classes = classes.drop("copies")
    of_class = join_heavy_apart(filled.select("set_hash", "doc_id"), classes, "set_hash", heavy)
    of_class = stored(of_class.select("doc_id", "member"), "class_members")
    same_id = of_class.groupBy("doc_id").agg(F.min("member").alias("a"), F.max("member").alias("b")).where("a < b")
    sets = filled.join(classes, (filled["doc_id"] == classes["member"]) & (filled["set_hash"] == classes["set_hash"]))
    members = bucket_members(sets.select("doc_id", "left_keys", "right_keys"))

    shared = members.groupBy("bucket").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"))
    shared = shared.where("leader < last").select("bucket", "leader")
    crowded = stored(members.join(shared, "bucket"), "shared_buckets")
    by_leader = stored(crowded.where("leader < doc_id").select(F.col("leader").alias("a"), F.col("doc_id").alias("b")).distinct(), "led_pairs")
    links = stored(confirmed(by_leader, docs, width, similarity).union(same_id.select("a", "b")), "links_to_leaders")

    names = connected_components(links)
    placed = crowded.join(names, crowded["doc_id"] == names["node"], "left").select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    unsettled = stored(placed.join(mixed.select("bucket"), "bucket").select("doc_id", "component").distinct(), "unsettled")
    texts = stored(docs.select("doc_id", "text").join(unsettled, "doc_id", "left_semi"), "unsettled_texts")
    more = links_across(texts, unsettled, width, similarity)
    names = connected_components(links.union(more))

    component = of_class.join(names, of_class["member"] == names["node"], "left").select(
        "doc_id", F.coalesce("component", "member").alias("component_id")
    )
    component = component.groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    return signed.join(component, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.col("component_id").isNull() | (F.col("component_id") == F.col("doc_id"))).alias("kept"),
    )


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, on sets of two-word shingles."""
    return near_duplicate_components(read_documents(spark, folder), width=2)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, on five-word shingles.  Of rows
    that repeat a kept id one stays."""
    found = near_duplicate_components(docs)
    dropped = found.where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
