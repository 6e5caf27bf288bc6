"""Which columns of a table determine another one, such as a stock code its description, and how many rows break the rule.

Rows that break a rule within parts of a table break it in the whole table too. Where all rows with equal determining values
lie in the same part, the parts together give the exact number; otherwise they give a number that it cannot fall below, which
is enough to rule most candidates out. So the rows are laid out by one column after another, and each task counts all open
candidates on its own rows. What is left has no column that spreads the rows, and is counted one set of columns at a time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import run_folder

MOST_EXCEPTIONS = 0.02  # share of rows that may break a rule
ITEMS_AT_ONCE = 16  # expressions in one generated method; the JVM does not compile very long ones
ROWS_AT_ONCE = 2 ** 19  # that a task holds in memory

ColumnSet = frozenset[str]
Candidate = tuple[ColumnSet, str]


def _value(names: ColumnSet, salt: int = 0) -> Column:
    """One code for a row's values in several columns."""
    return F.xxhash64(F.lit(salt), *sorted(names))


def _for_each(coded: DataFrame, items: Sequence[Column]) -> DataFrame:
    """One row for each row and item, a struct; `at` is the number of the item."""
    numbered = [F.struct(F.lit(at).alias("at"), item.alias("item")) for at, item in enumerate(items)]
    return reduce(DataFrame.union, [coded.select(F.inline(F.array(*numbered[start:start + ITEMS_AT_ONCE])))
                                    for start in range(0, len(items), ITEMS_AT_ONCE)]).select("at", "item.*")


def _distinct_values(coded: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """About how many distinct values each column has."""
    return coded.agg(*[F.approx_count_distinct(name).alias(name) for name in columns]).first().asDict()


def _exceptions_in_part(codes: dict[str, np.ndarray], candidates: Collection[Candidate]) -> Counter[Candidate]:
    """For each candidate the rows to remove from these, where there are any."""
    names, found = list(codes), Counter()
    ids = {name: pd.factorize(values)[0].astype(np.int64) for name, values in codes.items()}
    sizes = {name: int(values.max()) + 1 for name, values in ids.items()}
    open_sets = {left for left, _ in candidates}
    # Sets grow by columns in the given order, so these are all sets on the way to an open one.
    passed = {frozenset(sorted(left, key=names.index)[:size]) for left in open_sets for size in range(1, len(left) + 1)}

    def extend(left: ColumnSet, rows: np.ndarray, groups: np.ndarray, start: int, dependents: list[str]) -> None:
        for at in range(start, len(names)):
            wider = left | {names[at]}
            if wider not in passed:
                continue
            values = pd.factorize(groups * sizes[names[at]] + ids[names[at]][rows])[0]
            shared = np.bincount(values)[values] > 1  # a row with values of its own breaks no rule, nor with more columns
            inner_rows, inner = rows[shared], values[shared]
            if not len(inner):
                continue
            broken = []
            for right in dependents:
                if right in wider:
                    continue
                if (wider, right) in candidates:
                    cell, cells = pd.factorize(inner * sizes[right] + ids[right][inner_rows])
                    commonest = np.zeros(int(inner.max()) + 1, np.int64)
                    np.maximum.at(commonest, cells // sizes[right], np.bincount(cell))
                    exceptions = len(inner) - int(commonest.sum())
                    if not exceptions:  # then there are none with more columns either
                        continue
                    found[wider, right] += exceptions
                broken.append(right)
            if broken:
                extend(wider, inner_rows, inner, at + 1, broken)

    count = len(next(iter(codes.values())))
    extend(frozenset(), np.arange(count), np.zeros(count, np.int64), 0, names)
    return found


def _exceptions_in_parts(coded: DataFrame, by: str, whole: bool, columns: Sequence[str], candidates: Sequence[Candidate],
                         rows: int) -> dict[Candidate, int]:
    """For each candidate the rows to remove within parts of the table, which never are more than in the whole table.

    Rows with equal values in the column `by` are in the same part if `whole`; else parts have a bounded number of rows.
    """
    most, numbers = ROWS_AT_ONCE, {candidate: at for at, candidate in enumerate(candidates)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = Counter(), []

        def count_held() -> None:
            if held:
                part = pa.Table.from_batches(held)
                found.update(_exceptions_in_part({name: part[name].to_numpy() for name in columns}, numbers.keys()))
                held.clear()

        for batch in batches:
            if not whole and sum(map(len, held)) + len(batch) > most:
                count_held()
            if len(batch):
                held.append(batch)
        count_held()
        yield pa.RecordBatch.from_pydict({"at": pa.array([numbers[candidate] for candidate in found], pa.int64()),
                                          "exceptions": pa.array(list(found.values()), pa.int64())})

    tasks = max(int(coded.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2 * rows // most)
    parts = coded.select(*columns).repartition(tasks, *[by] * whole).mapInArrow(count, "at bigint, exceptions bigint")
    sums = dict(parts.groupBy("at").agg(F.sum("exceptions")).collect())
    return {candidate: sums.get(at, 0) for candidate, at in numbers.items()}


def _exceptions(coded: DataFrame, candidates: Sequence[Candidate], rows: int) -> dict[Candidate, int]:
    """For each candidate the rows to remove so that equal determining values have equal dependent values."""
    # Two codes for each set of values, as one code of 64 bits could be shared by chance in a very large table.
    cells = _for_each(coded, [F.struct(_value(left, 1).alias("left"), _value(left, 2).alias("left2"), F.col(right).alias("right"))
                              for left, right in candidates])
    group = ["at", "left", "left2"]
    commonest = (cells.groupBy(*group, "right").agg(F.count(F.lit(1)).alias("n"))
                 .groupBy(*group).agg(F.max("n").alias("kept")))
    kept = {row["at"]: row["kept"] for row in commonest.groupBy("at").agg(F.sum("kept").alias("kept")).collect()}
    return {candidate: rows - kept[at] for at, candidate in enumerate(candidates)}


def column_rules(table: DataFrame, columns: Sequence[str], most_exceptions: float = MOST_EXCEPTIONS) -> DataFrame:
    """(determinants, dependent, exceptions, exception_share) of all rules that hold with no smaller set of columns.

    Nulls equal nulls and NaNs equal NaNs. An empty table has no rules. Meant for up to about a dozen columns, as the number
    of sets doubles with each.
    """
    spark = table.sparkSession
    folder = run_folder(spark, "column-codes")
    table.select(*[F.xxhash64(F.col(name).isNull(), name).alias(name) for name in columns]).write.parquet(folder)
    coded = spark.read.parquet(folder)
    rows = coded.count()
    most, found, candidates = most_exceptions * rows, {}, []
    if rows:
        distinct = _distinct_values(coded, columns)
        columns = sorted(columns, key=lambda name: (-distinct[name], name))
        candidates = [(frozenset(left), right) for size in range(1, len(columns)) for left in combinations(columns, size)
                      for right in columns if right not in left]
    for by in columns:
        if not any(by in left for left, _ in candidates):
            continue
        whole = coded.groupBy(by).count().agg(F.max("count")).first()[0] <= ROWS_AT_ONCE // 2
        if whole or by == columns[0]:
            counted = _exceptions_in_parts(coded, by, whole, columns, candidates, rows)
            found |= {(left, right): count for (left, right), count in counted.items() if whole and by in left}
            candidates = [candidate for candidate in candidates if candidate not in found and counted[candidate] <= most]
    while candidates:
        fewest = min(len(left) for left, _ in candidates)
        found |= _exceptions(coded, [candidate for candidate in candidates if len(candidate[0]) == fewest], rows)
        candidates = [(left, right) for left, right in candidates if len(left) > fewest and not any(
            right == other and known < left and count <= most for (known, other), count in found.items())]
    rules = {candidate: count for candidate, count in found.items() if count <= most}
    minimal = [(",".join(sorted(left)), right, count, count / rows) for (left, right), count in rules.items()
               if not any(other == right and known < left for known, other in rules)]
    return spark.createDataFrame(minimal, "determinants string, dependent string, exceptions bigint, exception_share double")
