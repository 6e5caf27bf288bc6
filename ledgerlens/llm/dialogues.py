"""Conversations as chat training texts, once from the view of every participant.

In each view one participant is the assistant and the others are users with their names. The characters that the
assistant says are listed as spans to train on; everything else is context.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from ledgerlens.session import run_folder

TURNS_PER_PART = 64
ROWS_PER_PART = 1024
CONTEXT_MESSAGES = 4  # messages before a part that are repeated at its head
_RANGE_BITS = 16
NARRATOR = "system"
UNNAMED = "unknown"

_SPAN = StructType([StructField("start", LongType()), StructField("end", LongType())])
_VIEW = StructType([StructField("text", StringType()), StructField("trained", ArrayType(_SPAN))])


def render(messages: list[dict], speaker: str, n_context: int = 0) -> dict:
    """The messages (`role`, `text`) with `speaker` as assistant, and the spans of what the assistant says.

    The first `n_context` messages are context whoever says them.

    `<|` inside a message is written `< |`, so that no message can pretend to be another one.
    """
    parts, trained, at = [], [], 0
    for number, message in enumerate(messages):
        role, said = message["role"], (message["text"] or "").replace("<|", "< |")
        head = ("<|assistant|>" if role == speaker else "<|system|>" if role == NARRATOR
                else f"<|user name={(role or UNNAMED).replace('<|', '< |')}|>") + "\n"
        if role == speaker and number >= n_context:
            trained.append({"start": at + len(head), "end": at + len(head) + len(said)})
        parts.append(f"{head}{said}<|end|>\n")
        at += len(parts[-1])
    return {"text": "".join(parts), "trained": trained}


@F.arrow_udf(_VIEW)
def _views(context: pa.Array, messages: pa.Array, speakers: pa.Array) -> pa.Array:
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return pa.array([render(before.as_py() + said.as_py(), speaker.as_py(), len(before))
                     for before, said, speaker in zip(context, messages, speakers)],
                    pa.struct([("text", pa.string()), ("trained", pa.list_(span))]))


def _sorted_messages() -> Column:
    return F.array_sort(F.collect_set(F.struct("turn", "role", "text")))


def _pieces(messages: DataFrame) -> DataFrame:
    """`messages` in pieces: `conversation`, `part`, `piece` and the sorted distinct `messages`.

    Only parts of over ROWS_PER_PART messages have several pieces. Their messages are counted by turn and a range of checksums,
    and it is these counts that are ordered, not the messages.
    """
    checksum = F.xxhash64("role", "text")
    said = messages.withColumn("part", F.coalesce(F.floor(F.col("turn") / TURNS_PER_PART), F.lit(0))).withColumn(
        "range", F.shiftrightunsigned(checksum, 64 - _RANGE_BITS))
    place = ["conversation", "part", "turn", "range"]
    counts = said.groupBy(*place).agg(F.count_distinct(checksum).alias("n"))
    before = F.sum("n").over(Window.partitionBy("conversation", "part").orderBy("turn", "range")) - F.col("n")
    later = counts.withColumn("piece", F.floor(before / ROWS_PER_PART)).where("piece > 0").select(
        "piece", *[F.col(name).alias(f"_{name}") for name in place])
    return (said.join(later, [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in place], "left")
            .groupBy("conversation", "part", F.coalesce("piece", F.lit(0)).alias("piece"))
            .agg(_sorted_messages().alias("messages")))


def _in_one(messages: DataFrame) -> DataFrame:
    return messages.groupBy("conversation").agg(_sorted_messages().alias("messages")).select(
        "conversation", F.lit(0).cast("long").alias("part"), F.lit(0).cast("long").alias("piece"), "messages")


def _contexts(pieces: DataFrame) -> DataFrame:
    """The `context` of every piece that has others before it, as `_conversation`, `_part`, `_piece` and `context`.

    What each piece needs is found over one short row for each piece; only then are messages fetched.
    """
    told = F.filter("messages", lambda message: message["role"] == NARRATOR)
    at = F.struct("part", "piece")
    in_order = Window.partitionBy("conversation").orderBy("part", "piece")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    telling = F.when(F.exists("messages", lambda message: message["role"] == NARRATOR), at)
    needs = pieces.select("conversation", "part", "piece", telling.alias("telling")).select(
        F.col("conversation").alias("_conversation"), F.col("part").alias("_part"), F.col("piece").alias("_piece"),
        F.array_compact(F.array(F.first("telling", True).over(earlier), F.last("telling", True).over(earlier))).alias("tellers"),
        F.collect_list(at).over(in_order.rowsBetween(-CONTEXT_MESSAGES, -1)).alias("recent"))
    needs = needs.withColumn("source", F.explode(F.array_union("tellers", "recent")))
    heads = pieces.select("conversation", "part", "piece", told.alias("told"), _latest(F.col("messages")).alias("latest"))
    nothing = F.slice("latest", 1, 0)
    return (needs.join(heads, F.col("_conversation").eqNullSafe(F.col("conversation")) & (F.col("source.part") == F.col("part"))
                       & (F.col("source.piece") == F.col("piece")))
            .withColumn("told", F.when(F.array_contains("tellers", F.col("source")), F.col("told")).otherwise(nothing))
            .withColumn("latest", F.when(F.array_contains("recent", F.col("source")), F.col("latest")).otherwise(nothing))
            .groupBy("_conversation", "_part", "_piece")
            .agg(F.array_sort(F.collect_list(F.struct("source", "told", "latest"))).alias("found"))
            .select("_conversation", "_part", "_piece", F.array_sort(F.array_union(
                F.flatten("found.told"), _latest(F.flatten("found.latest")))).alias("context")))


def _latest(messages: Column) -> Column:
    return F.slice(messages, F.greatest(F.size(messages) - CONTEXT_MESSAGES, F.lit(0)) + 1, F.lit(CONTEXT_MESSAGES))


def participant_views(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                      text: str = "text", whole: bool = False) -> DataFrame:
    """One row per conversation, participant and part: `speaker`, `part`, `piece`, `n_turns`, `text` and `trained`.

    Every role but `system` takes part. Turns follow their number, then role and text; turns without a number come first.
    Long conversations are cut into parts of TURNS_PER_PART turn numbers, and a part in which numbers repeat many times
    into pieces, so that no row grows without bound; parts and pieces in order make up the whole conversation. Each begins
    with what came before it, as context that is not trained on and not counted in `n_turns`: the system messages of the
    first and of the latest earlier piece that has any, and the last CONTEXT_MESSAGES messages. Messages that repeat in full
    count once. Messages without a role are context from an unknown user; conversations without any
    participant have no view. Null texts count as empty. With `whole`, every conversation stays in one part; use it where the
    longest one fits into a row.
    """
    said = messages.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
                           F.col(role).alias("role"), F.col(text).alias("text"))
    folder = run_folder(messages.sparkSession, "dialogues")
    (_in_one(said) if whole else _pieces(said)).write.parquet(folder)  # read three times from here on
    pieces = messages.sparkSession.read.parquet(folder)
    place = ["conversation", "part", "piece"]
    here = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in place]
    parts = pieces.join(_contexts(pieces), here, "left").select(
        *place, "messages", F.coalesce("context", F.slice("messages", 1, 0)).alias("context"))
    # Speakers meet the places of their pieces first, so that the messages of a conversation stay spread over tasks.
    speakers = (said.select(F.col("conversation").alias("_in"), F.col("role").alias("speaker"))
                .where(F.col("speaker") != NARRATOR).distinct())
    views = (pieces.select(*[F.col(name).alias(f"_{name}") for name in place])
             .join(speakers, F.col("_conversation").eqNullSafe(F.col("_in"))).drop("_in"))
    return (parts.join(views, here)
            .withColumn("view", _views("context", "messages", "speaker"))
            .select(F.col("conversation").alias(conversation), "speaker", "part", "piece",
                    F.size("messages").alias("n_turns"), "view.text", "view.trained"))
