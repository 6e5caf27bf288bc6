"""Near duplicates: texts whose sets of word shingles have a Jaccard similarity of 0.75 or more, as components.

Texts with equal shingle sets are folded to one representative first. MinHash samples of the representatives are
banded into buckets, and their odd sketches (parity bitmaps of the samples) tell from XOR population counts which
members of a bucket are worth comparing. Full shingle sets confirm every link.
"""

from __future__ import annotations

import hashlib
import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.shingles import minhashes, shingle_set
from ledgerlens.llm.udfs import struct_of_text

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BANDS = 32
ROWS_PER_BAND = 4  # a pair at the threshold misses all bands in 5 of a million cases
SKETCH_WORDS = 8  # 512 bits
LEADERS = 3


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """A parity bitmap of numbered MinHash samples as signed 64-bit words: each sample flips one bit."""
    bits = 64 * SKETCH_WORDS
    mixed = (samples.astype(np.uint64) + np.arange(1, len(samples) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    parity = np.bincount((mixed >> np.uint64(40)).astype(np.int64) % bits, minlength=bits) & 1
    return np.packbits(parity.astype(np.uint8)).view(np.int64)


def sketch_similarity(flipped: int, samples: int = BANDS * ROWS_PER_BAND) -> float:
    """The Jaccard similarity that two odd sketches which differ in `flipped` bits suggest."""
    bits = 64 * SKETCH_WORDS
    return 1 + bits / (4 * samples) * math.log(max(1e-9, 1 - 2 * flipped / bits))


# Four standard deviations (0.06 each) below the threshold, so that the sketch drops next to no true link.
MAX_FLIPPED = max(x for x in range(64 * SKETCH_WORDS // 2) if sketch_similarity(x) >= SIMILARITY_PERCENT / 100 - 0.24)


def _profile(text: str | None) -> tuple:
    shingles = shingle_set(text, SHINGLE_WORDS)
    if not len(shingles):
        return 0, None, None, None
    samples = minhashes(shingles, BANDS * ROWS_PER_BAND)
    bands = [int.from_bytes(hashlib.blake2b(bytes([band]) + part.tobytes(), digest_size=8).digest(), "big", signed=True)
             for band, part in enumerate(samples.reshape(BANDS, ROWS_PER_BAND))]
    return len(shingles), hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(), odd_sketch(samples), bands


shingle_profile = struct_of_text(lambda: _profile, n_shingles=pa.int64(), set_id=pa.binary(),
                                 sketch=pa.list_(pa.int64()), bands=pa.list_(pa.int64()))


@lru_cache(8)
def _shingles(text: str | None) -> np.ndarray:
    return shingle_set(text, SHINGLE_WORDS)


def _similar(first: str | None, second: str | None) -> bool:
    one, other = _shingles(first), _shingles(second)
    both = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * both >= SIMILARITY_PERCENT * (len(one) + len(other) - both) > 0


@F.arrow_udf(BooleanType())
def similar_texts(first: pa.Array, second: pa.Array) -> pa.Array:
    """Whether the full shingle sets of two texts reach the similarity."""
    return pa.array([_similar(a.as_py(), b.as_py()) for a, b in zip(first, second)], pa.bool_())


def _flipped(one: str, other: str) -> Column:
    """In how many bits the odd sketches of two bucket members differ."""
    return sum((F.bit_count(F.col(f"{one}.sketch")[i].bitwiseXOR(F.col(f"{other}.sketch")[i]))
                for i in range(SKETCH_WORDS)), F.lit(0))


def _plausible(one: str, other: str) -> Column:
    """Sizes and sketches allow the similarity."""
    sizes = F.col(f"{one}.n_shingles"), F.col(f"{other}.n_shingles")
    return ((100 * F.least(*sizes) >= SIMILARITY_PERCENT * F.greatest(*sizes)) & (_flipped(one, other) <= MAX_FLIPPED))


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of ids whose texts are similar, materialised."""
    second = pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    both = second.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    return both.where(similar_texts("text_a", "text_b")).select("a", "b").checkpoint()


def _bucket_members(sets: DataFrame) -> DataFrame:
    """One row per representative and bucket that it shares with another one: bucket, member (id, size, sketch)."""
    banded = sets.select("id", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    return (banded.join(shared.select("bucket"), "bucket")
            .join(sets.select("id", F.struct("id", "n_shingles", "sketch").alias("member")), "id")
            .select("bucket", "member").checkpoint())


def _pairs_with_leaders(members: DataFrame) -> DataFrame:
    """Each member with its most similar leader, for several random choices of one leader per bucket.

    A dense group of copies becomes connected by a few pairs per member instead of all pairs.
    """
    leaders = members.groupBy("bucket").agg(F.array(*(
        F.struct(F.lit(turn).alias("turn"), F.min_by("member", F.xxhash64("member.id", F.lit(turn))).alias("leader"))
        for turn in range(LEADERS))).alias("leaders"))
    led = (members.join(leaders.select("bucket", F.explode("leaders").alias("led")), "bucket")
           .select("member", "led.turn", "led.leader")
           .where((F.col("member.id") != F.col("leader.id")) & _plausible("member", "leader")))
    return (led.groupBy("turn", F.col("member.id").alias("b"))
            .agg(F.min_by("leader.id", F.struct(_flipped("member", "leader"), "leader.id")).alias("a"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


@F.arrow_udf(ArrayType(LongType()))
def shingle_list(texts: pa.Array) -> pa.Array:
    """The distinct shingle hashes of each text as signed integers."""
    return pa.array([_shingles(text.as_py()).view(np.int64) for text in texts], pa.list_(pa.int64()))


def _pairs_across(members: DataFrame, components: DataFrame, texts: DataFrame) -> DataFrame:
    """All possible pairs among members whose buckets still hold several components.

    Every text's shingles are put in one common order, rare ones first. Two similar texts then share a shingle so early
    in both orders that enough of either set is left after it. Texts that merely resemble a large group differ from it in
    their rare shingles and meet nobody there.
    """
    named = (members.join(components, F.col("member.id") == F.col("node"), "left")
             .select("bucket", "member.id", F.coalesce("component", "member.id").alias("component")))
    mixed = named.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    open_ids = named.join(mixed.where("low < high").select("bucket"), "bucket").select("id", "component").distinct()
    shingles = (texts.join(open_ids, "id").select("id", "component", F.xxhash64("text").alias("version"),
                                                  shingle_list("text").alias("shingles"))
                .select("id", "component", "version", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
                .checkpoint())
    shared = (shingles.groupBy("shingle").agg(F.count("*").alias("uses"), F.min("component").alias("low"),
                                              F.max("component").alias("high")).where("uses > 1"))
    own = Window.partitionBy("id", "version")
    # Shingles that no other text has come first; only their number matters.
    early = (shingles.join(shared, "shingle")
             .withColumn("place", F.col("n") - F.count("*").over(own)
                         + F.row_number().over(own.orderBy("uses", "shingle")))
             .where((100 * (F.col("n") - F.col("place") + 1) >= SIMILARITY_PERCENT * F.col("n")) & (F.col("low") < F.col("high")))
             .select("shingle", "id", "component", "n", "place"))
    # Two texts whose shared shingle comes after the first seventh of both have too little left in common. So texts of one
    # template, which begin with shingles of their own, are not compared with each other.
    one, other = early.where("7 * (n - place + 1) >= 6 * n").alias("x"), early.alias("y")
    late_in_y = 7 * (F.col("y.n") - F.col("y.place") + 1) < 6 * F.col("y.n")
    left = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place")) + 1
    enough = (100 + SIMILARITY_PERCENT) * left >= SIMILARITY_PERCENT * (F.col("x.n") + F.col("y.n"))
    return (one.join(other, (F.col("x.shingle") == F.col("y.shingle")) & (late_in_y | (F.col("x.id") < F.col("y.id")))
                     & (F.col("x.component") != F.col("y.component")) & enough)
            .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct())


def near_duplicate_components(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of `docs`: its id, `n_shingles` and `component_id`, the smallest id that links lead to.

    Rows without words have no shingles and stand alone. Rows that repeat an id are judged by their own texts. Rows
    without an id have a component only if a row with an id has the same shingles. Other columns are not used.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    profiles = rows.select("id", shingle_profile("text").alias("profile")).select("id", "profile.*").checkpoint()
    sets = (profiles.where("n_shingles > 0 and id is not null").groupBy("set_id")
            .agg(F.min(F.struct("id", "n_shingles", "sketch", "bands")).alias("first"))
            .select("set_id", "first.*").checkpoint())
    members = _bucket_members(sets)
    texts = rows.join(members.select("member.id").distinct(), "id", "left_semi").checkpoint()
    links = _confirmed(_pairs_with_leaders(members), texts)
    links = links.union(_confirmed(_pairs_across(members, connected_components(links), texts), texts))
    named = (sets.select("set_id", "id").join(connected_components(links), F.col("id") == F.col("node"), "left")
             .select("set_id", F.coalesce("component", "id").alias("component")))
    return (profiles.select("id", "n_shingles", "set_id").join(named, "set_id", "left")
            .select(F.col("id").alias(id), "n_shingles", F.coalesce("component", "id").alias("component_id")))
