"""How the order of quality filters changes what each of them removes.

Every text is measured in one pass by a byte transducer: a table gives, for the state before a byte and the byte itself,
the state after it and what the byte adds to the counts. Word spans go into a hash table that compares the words
themselves, so the number of distinct words is exact.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerlens.llm.udfs import struct_of_text

BLOCK_BYTES = 1 << 18

# What a byte can add: a word begins or ended before it, a capital A-Z, a code point, one of the symbols #$%&*|.
BEGINS, ENDED, CAPITAL, POINT, SYMBOL = (1 << bit for bit in range(5))
BETWEEN, INSIDE = 0, 1  # states: between words, inside a word


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """The state after each byte and, for each state before it, what the byte adds."""
    after, adds = np.empty(256, np.uint8), np.zeros((2, 256), np.uint8)
    for byte in range(256):
        after[byte] = BETWEEN if byte == 0x20 or 0x09 <= byte <= 0x0D else INSIDE
        alike = (CAPITAL * (0x41 <= byte <= 0x5A)
                 | POINT * (byte & 0xC0 != 0x80)  # the other bytes continue a UTF-8 sequence
                 | SYMBOL * (byte in b"#$%&*|"))
        adds[BETWEEN, byte] = alike | BEGINS * (after[byte] == INSIDE)
        adds[INSIDE, byte] = alike | ENDED * (after[byte] == BETWEEN)
    return after, adds.ravel()


_AFTER, _ADDS = _tables()


def text_counts(text: bytes | None) -> tuple[int, int, int, int, int]:
    """Words, distinct words, capitals, code points and symbols of a UTF-8 text; null counts as empty."""
    text = text or b""
    letters = np.frombuffer(text, np.uint8)
    seen, totals, state, begun = set(), np.zeros(32, np.int64), BETWEEN, []
    for start in range(0, len(letters), BLOCK_BYTES):
        block = letters[start:start + BLOCK_BYTES]
        after = _AFTER[block]
        before = np.concatenate(([state], after[:-1])).astype(np.uint16)
        added = _ADDS[(before << 8) | block]
        totals += np.bincount(added, minlength=32)
        begins = begun + (np.flatnonzero(added & BEGINS) + start).tolist()
        ends = (np.flatnonzero(added & ENDED) + start).tolist()
        seen.update(map(text.__getitem__, map(slice, begins, ends)))
        state, begun = after[-1], begins[len(ends):]
    seen.update(text[at:] for at in begun)
    words, capitals, points, symbols = (int(totals[np.arange(32) & kind > 0].sum())
                                        for kind in (BEGINS, CAPITAL, POINT, SYMBOL))
    return words, len(seen), capitals, points, symbols


counted = struct_of_text(lambda: text_counts, words=pa.int64(), distinct=pa.int64(), capitals=pa.int64(),
                         points=pa.int64(), symbols=pa.int64())

# Filter letter -> when a text with these counts fails it.
TEXT_FILTERS: dict[str, Column | str] = {
    "A": "words < 100",
    "B": "100 * distinct < 80 * words",
    "C": "100 * capitals > 10 * points",
    "D": "symbols > 0",
}
COPY_FILTER = "E"  # fails every copy of a text but the one with the smallest id


def _failure_counts(docs: DataFrame, labels: DataFrame, id: str, text: str, part: str) -> DataFrame:
    """Documents per part, set of failed filters (one bit each) and labels."""
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    measured = docs.select(F.col(id).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                           F.unhex(F.sha2(content, 256)).alias("digest"), counted(content).alias("counts"))
    bits = [F.when(F.expr(rule), 1 << bit).otherwise(0) for bit, rule in enumerate(TEXT_FILTERS.values())]
    failed = measured.select("id", "part", "digest", "counts.*").select("id", "part", "digest", sum(bits).alias("failed"))
    marks = labels.groupBy(F.col(id).alias("id")).agg(F.max(F.col("quality") == 1).alias("good"),
                                                      F.max(F.col("toxic") == 1).alias("toxic"))
    known = failed.join(marks, "id", "left").withColumns({name: F.coalesce(name, F.lit(False)) for name in ("good", "toxic")})
    # Copies fold to one row per kind before they meet, so a text that half the table repeats stays a few rows.
    kind = ["part", "good", "toxic"]
    folded = known.groupBy("digest", *kind).agg(F.count("*").alias("docs"), F.min("id").alias("id"),
                                                F.first("failed").alias("failed"))
    first = F.row_number().over(Window.partitionBy("digest").orderBy(F.col("id").asc_nulls_last(), *kind)) == 1
    split = folded.withColumn("originals", first.cast("long")).select(*kind, F.explode(F.array(
        F.struct("failed", F.col("originals").alias("docs")),
        F.struct(F.col("failed").bitwiseOR(1 << len(TEXT_FILTERS)).alias("failed"),
                 (F.col("docs") - F.col("originals")).alias("docs")))).alias("cell"))
    return split.groupBy(*kind, "cell.failed").agg(F.sum("cell.docs").alias("docs")).where("docs > 0")


def filter_audit(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text",
                 part: str = "lang") -> DataFrame:
    """(part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley) for every part
    of the documents, order of the filters and step in it.

    A text counts as a copy if an equal one has a smaller id; among rows with the same id and text, one is no copy, and
    rows without an id come last. Null texts count as empty, null parts as the empty part. `labels` (id, quality, toxic)
    may lack documents; a document labelled more than once has every label it was given. No documents, no rows.
    """
    cells = _failure_counts(docs, labels, id, text, part)
    letters = [*TEXT_FILTERS, COPY_FILTER]
    orders = [("".join(letters[at] for at in order), step + 1, order[step], sum(1 << at for at in order[:step]))
              for order in permutations(range(len(letters))) for step in range(len(letters))]
    steps = docs.sparkSession.createDataFrame(orders, "filter_order string, step int, filter int, earlier int")

    # What a filter removes depends on the set of filters before it, not on their order.
    own = F.call_function("shiftleft", F.lit(1), F.col("filter"))
    placed = (cells.withColumn("filter", F.explode(F.sequence(F.lit(0), F.lit(len(letters) - 1))))
              .withColumn("own", own)
              .withColumn("earlier", F.explode(F.sequence(F.lit(0), F.lit((1 << len(letters)) - 1))))
              .where(F.col("earlier").bitwiseAND(F.col("own")) == 0))
    fails = F.col("failed").bitwiseAND(F.col("own")) != 0
    reached = F.col("failed").bitwiseAND(F.col("earlier")) == 0

    def docs_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("docs")).otherwise(0))

    effects = placed.groupBy("part", "filter", "earlier").agg(
        docs_where(reached & ~fails).alias("kept"), docs_where(reached & fails).alias("removed"),
        docs_where(~reached & fails).alias("redundant"),
        docs_where(F.col("failed") == F.col("own")).alias("unique_fails"),
        docs_where(reached & fails & F.col("good")).alias("good_lost"),
        docs_where(reached & fails & F.col("toxic")).alias("toxic_lost"))
    everywhere = F.sum("removed").over(Window.partitionBy("part", "filter"))
    return (effects.join(steps, ["filter", "earlier"]).withColumn("shapley", everywhere)
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
                    "toxic_lost", "shapley"))
