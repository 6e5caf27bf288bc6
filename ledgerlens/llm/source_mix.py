"""Mixing overlapping sources to target weights.

Documents are aggregated by the set of sources they belong to. A flow of words runs from these groups to the sources'
targets: a group can give its words once, and again at a higher cost, so words repeat only where a target needs it. Each
group then gives whole documents, chosen by a seeded order. The driver sees groups and sources, never documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window, functions as F

from ledgerlens.session import run_folder

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
SHARE = 1.5  # words of the mix for each word of the documents
MOST_COPIES = 2
_KEY_BITS, _BUCKET_BITS = 63, 12  # 4096 ranges of keys: few sums for a group, and few documents in the range that is ordered

Members = tuple[str | None, ...]


def source_targets(sizes: dict[str | None, int], words: Fraction, weights: Sequence[int],
                   most_copies: int) -> dict[str | None, Fraction]:
    """How many of `words` each source gives: they are shared by weight, up to `most_copies` times the source's size.

    Sources take the weights in turn, ordered by code point with the null source last. What a full source cannot take
    goes to the others by weight, until none is above its limit.
    """
    ordered = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[at % len(weights)] for at, name in enumerate(ordered)}
    left, targets = words, {}
    while len(targets) < len(sizes):
        rate = left / sum(weight[name] for name in ordered if name not in targets)
        full = [name for name in ordered if name not in targets and weight[name] * rate >= most_copies * sizes[name]]
        if not full:
            return targets | {name: weight[name] * rate for name in ordered if name not in targets}
        for name in full:
            targets[name] = Fraction(most_copies * sizes[name])
            left -= targets[name]
    return targets


def route_words(groups: Sequence[tuple[Members, int]], quotas: dict[str | None, int], most_copies: int) -> list[int]:
    """Words to take from each group (its sources, its size) so that the sources' quotas are filled at the least cost.

    The n-th copy of a group's words costs more than all earlier ones, the same for every group. Cheapest paths hence
    begin with first copies, then second ones, and may redirect words between sources that share groups.
    """
    taken, unmet = [0] * len(groups), dict(quotas)
    sent: dict[str | None, dict[int, int]] = defaultdict(dict)  # source -> group -> words

    def path_from(group: int) -> list[tuple[int, str | None]]:
        """Steps (group, source) to a source with an open quota. Each step after the first sends on words of a group
        that the source before it gives back."""
        givers, takers, queue = {}, {group: None}, [group]  # source -> who gives to it; group -> who gives back to it
        for giver in queue:
            for source in groups[giver][0]:
                if source in givers:
                    continue
                givers[source] = giver
                if unmet[source]:
                    steps = [(giver, source)]
                    while steps[-1][0] != group:
                        back = takers[steps[-1][0]]
                        steps.append((givers[back], back))
                    return steps[::-1]
                for other, words in sent[source].items():
                    if words and other not in takers:
                        takers[other] = source
                        queue.append(other)
        return []

    for _ in range(most_copies):
        for group, (_, spare) in enumerate(groups):
            while spare and (steps := path_from(group)):
                back = [(later, source) for (later, _), (_, source) in zip(steps[1:], steps)]
                words = min(spare, unmet[steps[-1][1]], *(sent[source][giver] for giver, source in back))
                for giver, source in steps:
                    sent[source][giver] = sent[source].get(giver, 0) + words
                for giver, source in back:
                    sent[source][giver] -= words
                unmet[steps[-1][1]] -= words
                taken[group] += words
                spare -= words
    return taken


def _cuts(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """For each group the last key of the documents whose words fit into `rest`, in the order of keys, and the `gap` left.

    Words are first added up in ranges of keys; only the range in which a group's limit lies is ordered by document.
    """
    ranged = sized.withColumn("bucket", F.shiftright("key", _KEY_BITS - _BUCKET_BITS))
    ranges = ranged.groupBy("members", "bucket").agg(F.sum("size").alias("words")).join(plan, "members")
    upto = F.sum("words").over(Window.partitionBy("members").orderBy("bucket"))
    edge = ranges.withColumn("before", upto - F.col("words")).where(F.col("before") + F.col("words") > F.col("rest"))
    edge = edge.groupBy("members", "rest").agg(F.min("bucket").alias("bucket"), F.min_by("before", "bucket").alias("before"))
    # One row for each group, which the driver holds already; sent to the documents, which then stay where they are.
    edge = sized.sparkSession.createDataFrame(edge.collect(), edge.schema)
    inside = ranged.join(F.broadcast(edge), ["members", "bucket"]).withColumn(
        "upto", F.col("before") + F.sum("size").over(Window.partitionBy("members", "bucket").orderBy("key")))
    fits = F.col("upto") <= F.col("rest")
    start = F.shiftleft("bucket", _KEY_BITS - _BUCKET_BITS) - 1
    return inside.groupBy("members", "bucket", "before", "rest").agg(
        F.max(F.when(fits, F.col("key"))).alias("last"), F.max(F.when(fits, F.col("upto"))).alias("filled")).select(
        "members", F.coalesce("last", start).alias("cut"), (F.col("rest") - F.coalesce("filled", "before")).alias("gap"))


def _fillers(sized: DataFrame, cuts: DataFrame) -> dict[Members, list[int]]:
    """Keys of a few documents behind each group's cut that fill its gap, the largest that fit first.

    Candidates are the first document of each size class, four classes for each doubling of the size.
    """
    behind = sized.join(F.broadcast(cuts), "members").where("key > cut and size > 0 and size <= gap")
    firsts = behind.groupBy("members", "gap", F.floor(4 * F.log2("size"))).agg(
        F.min("key").alias("key"), F.min_by("size", F.struct("key", "size")).alias("size"))
    chosen, left = defaultdict(list), {}
    for row in sorted(firsts.collect(), key=lambda row: (-row.size, row.key)):
        members = tuple(row.members)
        if row.size <= left.setdefault(members, row.gap):
            left[members] -= row.size
            chosen[members].append(row.key)
    return chosen


def mix_sources(docs: DataFrame, id: str = "doc_id", text: str = "text", sources: str = "source",
                weights: Sequence[int] = WEIGHTS, share: float = SHARE, most_copies: int = MOST_COPIES,
                seed: int = 0) -> DataFrame:
    """(id, size, copies, sources) for every document: its words, how often the mix takes it, and its sources with their
    sizes and targets.

    `sources` is a column with one source, null included, or an array of them. Texts without words and documents with an
    empty or null array of sources add nothing. Rows with the same id and text are taken equally often. The same rows and
    seed give the same mix, however the rows are partitioned.
    """
    spark = docs.sparkSession
    several = docs.schema[sources].dataType.typeName() == "array"
    members = (F.array_sort(F.array_distinct(F.coalesce(sources, F.array()))) if several
               else F.array(F.col(sources).cast("string")))
    folder = run_folder(spark, "mix")
    docs.select(F.col(id).alias("id"), members.alias("members"),
                F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                F.shiftrightunsigned(F.xxhash64(F.lit(seed), id, text), 64 - _KEY_BITS).alias("key")).write.parquet(folder)
    sized = spark.read.parquet(folder)

    groups = sorted(((tuple(row.members), row.size) for row in sized.groupBy("members").agg(F.sum("size").alias("size")).collect()),
                    key=repr)
    sizes: dict[str | None, int] = defaultdict(int)
    for names, size in groups:
        for name in names:
            sizes[name] += size
    words = Fraction(share) * sum(size for _, size in groups)
    targets = source_targets(sizes, words, weights, most_copies)
    taken = route_words(groups, {name: round(target) for name, target in targets.items()}, most_copies)

    plan = [(list(names), *divmod(words, size or 1)) for (names, size), words in zip(groups, taken)]
    rests = spark.createDataFrame(plan, "members array<string>, copies int, rest long").drop("copies")
    cuts = {tuple(row.members): row for row in _cuts(sized, rests).collect()}
    fillers = _fillers(sized, spark.createDataFrame(list(cuts.values()), "members array<string>, cut long, gap long"))
    choices = [(names, copies, cuts[tuple(names)].cut if tuple(names) in cuts else -1, fillers.get(tuple(names), []),
                [(name, sizes[name], float(targets[name])) for name in names]) for names, copies, _ in plan]
    chosen = spark.createDataFrame(choices, "members array<string>, copies int, cut long, fillers array<long>, "
                                            "sources array<struct<source: string, size: long, target: double>>")
    again = (F.col("key") <= F.col("cut")) | F.array_contains("fillers", F.col("key"))
    return sized.join(F.broadcast(chosen), "members").select(F.col("id").alias(id), "size",
                                                (F.col("copies") + again.cast("int")).alias("copies"), "sources")
