"""Matching returns, column rules, spelling repairs, demand changes and version differences against plain versions, on small
tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from ledgerlens.operators import codes, demand_changes, differences, prepare, returns, rules, spelling

LINES = ("source_file string, source_sheet string, row_number long, invoice string, stock_code string, quantity long, "
         "invoice_date timestamp_ntz, customer_id string")


def made_up_lines(draw: random.Random, count: int) -> list[tuple]:
    """Sales and returns of two customers and two products within a few days, nulls included."""
    start = dt.datetime(2011, 1, 1)
    return [("f", draw.choice("ab"), number, draw.choice(["C1", "1", "c1", None]), draw.choice("xxy"),
             draw.choice([None, 0, *range(-9, 10)]),
             draw.choice([None, *(start + dt.timedelta(hours=7 * draw.randint(0, 12)) for _ in range(9))]),
             draw.choice(["7", "7.0", "7", "8", "8.0", "8", None])) for number in range(count)]


def queue_matches(lines: list[tuple]) -> Counter:
    """Units per return and sale, by taking sold units from the front of a queue."""
    events, matches = [], Counter()
    for file, sheet, row, invoice, code, quantity, at, customer in lines:
        returned, place = (invoice or "").startswith("C"), (file, sheet, row)
        if quantity and (quantity < 0) == returned:
            if customer is not None and at is not None:
                events.append((at, returned, place, abs(quantity), (customer.removesuffix(".0"), code)))
            elif returned:
                matches[place, None] += -quantity
    waiting = defaultdict(list)
    for _, returned, place, units, key in sorted(events):
        for _ in range(units):
            if not returned:
                waiting[key].append(place)
            else:
                matches[place, waiting[key].pop(0) if waiting[key] else None] += 1
    return matches


def test_returns_take_units_from_the_oldest_sales(spark):
    for seed in range(3):
        lines = made_up_lines(random.Random(seed), 300)
        table = spark.createDataFrame(lines, LINES)
        found = returns.match_returns(table)
        rows = [tuple(row) for row in found.collect()]
        matches = {(row[:3], row[3:6] if row[5] is not None else None): row[6] for row in rows}
        assert len(matches) == len(rows) and matches == queue_matches(lines)
        taken = Counter()
        for (_, sale), units in matches.items():
            taken[sale] += units
        for row in returns.net_of_returns(table, found).collect():
            place = (row.source_file, row.source_sheet, row.row_number)
            assert row.returned_units == taken[place]
            assert row.quantity == (None if lines[row.row_number][5] is None else lines[row.row_number][5] - taken[place])
    assert returns.match_returns(table.limit(0)).count() == 0


def plain_rules(rows: list[tuple], names: list[str], most: float) -> dict:
    """All minimal rules, by trying every set of columns."""
    found = {}
    for right in range(len(names)):
        others = [at for at in range(len(names)) if at != right]
        for size in range(1, len(names)):
            for left in combinations(others, size):
                groups = defaultdict(Counter)
                for row in rows:
                    groups[tuple(row[at] for at in left)][row[right]] += 1
                exceptions = len(rows) - sum(max(group.values()) for group in groups.values())
                smaller = any(other == right and known < set(left) for known, other in found)
                if exceptions <= most * len(rows) and not smaller:
                    found[frozenset(left), right] = exceptions
    return {(",".join(sorted(names[at] for at in left)), names[right]): count for (left, right), count in found.items()}


def test_rules_equal_trying_every_set(spark, monkeypatch):
    draw, names = random.Random(3), ["b", "a", "d", "c", "e"]
    for spread in (3, 6):
        rows = []
        for _ in range(300):
            a, c = draw.randint(0, spread), draw.choice([None, "x", "y"])
            rows.append((str(a // 2) if draw.random() > 0.02 else None, a, draw.choice([math.nan, None, 1.5]) if c else 2.5, c,
                         a * 10 + len(c or "")))
        table = spark.createDataFrame(rows, "b string, a int, d double, c string, e int")
        found = rules.column_rules(table, names, 0.05).collect()
        plain = [tuple("NaN" if value != value else value for value in row) for row in rows]
        assert {(row.determinants, row.dependent): row.exceptions for row in found} == plain_rules(plain, names, 0.05)
    assert rules.column_rules(table.limit(0), names).count() == 0
    # A wrong guess costs more counts but changes nothing.
    estimate = rules._distinct_values
    monkeypatch.setattr(rules, "_distinct_values", lambda *table: {names: -count for names, count in estimate(*table).items()})
    assert sorted(rules.column_rules(table, names, 0.05).collect()) == sorted(found)


def test_sets_with_a_well_spread_column_are_not_shuffled_one_by_one(spark, monkeypatch):
    draw, names = random.Random(5), ["order", "item", "name", "land", "size"]
    rows = []
    for _ in range(600):
        order, item = draw.randint(0, 60), draw.randint(0, 20)
        rows.append((order, item, f"n{item // 2}" if draw.random() > 0.03 else None, "a" if order % 9 else "b", draw.randint(0, 3)))
    table = spark.createDataFrame(rows, "order int, item int, name string, land string, size int").repartition(3)
    single, count = [], rules._exceptions
    monkeypatch.setattr(rules, "_exceptions", lambda coded, candidates, rows: single.extend(candidates) or count(coded, candidates, rows))
    expected = plain_rules(rows, names, 0.05)

    def found() -> dict:
        return {(row.determinants, row.dependent): row.exceptions for row in rules.column_rules(table, names, 0.05).collect()}

    assert found() == expected and not single
    # With little memory for a task, values that are too common to lie in one part are counted by a shuffle of their own.
    monkeypatch.setattr(rules, "ROWS_AT_ONCE", 20)
    assert found() == expected and single


def edit_distance(one: str, other: str) -> int:
    costs = list(range(len(other) + 1))
    for at, letter in enumerate(one, 1):
        last, costs[0] = costs[0], at
        for to, target in enumerate(other, 1):
            last, costs[to] = costs[to], min(costs[to] + 1, costs[to - 1] + 1, last + (letter != target))
    return costs[-1]


def test_close_texts_equal_comparing_all(spark):
    draw = random.Random(5)
    texts = {"".join(draw.choices("aé \U0001F600", k=draw.randint(0, 6))) for _ in range(150)} | {"Norway", "Norwya", "Norwegen"}
    found = spelling.close_pairs(spark.createDataFrame([(text,) for text in texts], "text string")).collect()
    expected = {(one, other, edit_distance(one, other)) for one in texts for other in texts
                if one != other and edit_distance(one, other) <= 2}
    assert len(found) == len(expected) and {tuple(row) for row in found} == expected


def test_repairs_point_to_commoner_texts(spark):
    def table(**counts):
        return spark.createDataFrame([(name,) for name, count in counts.items() for _ in range(count)], "country string")

    found = spelling.spelling_repairs(table(Spain=5, Spian=1, Spai=1), table(Spin=2, Spain=1)).collect()
    assert {tuple(row) for row in found} == {
        ("Spian", "Spain", 2, 1, 0, 5, True), ("Spai", "Spain", 1, 1, 0, 5, True), ("Spin", "Spain", 1, 0, 2, 5, True),
        ("Spin", "Spai", 2, 0, 2, 1, False), ("Spin", "Spian", 1, 0, 2, 1, False)}


def cheapest_cuts(series: list[float], shortest: int) -> tuple[float, int, list[int]]:
    """The least cost over all ways to cut the series."""
    size = len(series)
    penalty = math.log(size) * sum((b - a) ** 2 for a, b in zip(series, series[1:])) / (size - 1)
    ways = []
    for count in range(size // shortest):
        for cuts in combinations(range(1, size), count):
            ends = [0, *cuts, size]
            if all(b - a >= shortest for a, b in zip(ends, ends[1:])):
                runs = [series[a:b] for a, b in zip(ends, ends[1:])]
                cost = sum(sum((value - sum(run) / len(run)) ** 2 for value in run) for run in runs)
                ways.append((cost + penalty * count, count, list(cuts)))
    return min(ways)


def test_demand_changes_equal_trying_all_cuts(spark):
    draw = random.Random(8)
    several = [[float(draw.randint(0, 4) + 30 * (at >= step) - 25 * (at >= step + 4)) for at in range(12)]
               for step in (3, 4, 5, 12) for _ in range(4)] + [[7.0] * 12, [0.0] * 11 + [9.0]]
    table = spark.createDataFrame([(at, series) for at, series in enumerate(several)], "at int, series array<double>")
    for row in demand_changes.best_cuts(table).collect():
        cost, count, cuts = cheapest_cuts(several[row["at"]], 3)
        assert math.isclose(row.best.cost, cost, rel_tol=1e-9, abs_tol=1e-9)
        assert (row.best.cuts, row.best.starts[1:]) == (count, cuts)


def test_demand_is_summed_by_month(spark):
    sold = [("x", 5, dt.datetime(2010, 1, 3)), ("x", 6, dt.datetime(2010, 1, 31, 23)), ("x", 7, dt.datetime(2010, 3, 1)),
            ("x", -9, dt.datetime(2010, 3, 1)), ("x", 1, None), ("x", 1, dt.datetime(2009, 12, 31)), ("y", 2, dt.datetime(2011, 1, 1))]
    lines = spark.createDataFrame(sold, "stock_code string, quantity long, invoice_date timestamp_ntz")
    assert demand_changes.monthly_units(lines, "2010-01", 3).collect() == [("x", [11.0, 0.0, 7.0])]


def test_version_differences_equal_counting(spark):
    draw = random.Random(2)
    rows = [(draw.choice(["2010-01", "2010-02", "2010-03", None]), draw.choice([None, math.nan, 1.0, 2.0]), draw.choice(["a", "b", None]))
            for _ in range(400)]
    versions = [rows[:300], rows[20:] + [("2010-01", 5.0, "new")]]
    kind = "year_month string, price double, country string"
    old, new = (spark.createDataFrame(version, kind) for version in versions)
    before, after = (Counter(tuple(str(value) for value in row) for row in version) for version in versions)
    for buckets in (1, 64):
        found = differences.row_differences(old, new, old.columns, buckets=buckets).collect()
        assert {tuple(map(str, row[:3])): tuple(row[3:]) for row in found} == {
            key: (before[key], after[key]) for key in before | after if before[key] != after[key]}
        assert len(found) == len({tuple(map(str, row[:3])) for row in found})
    assert differences.row_differences(old, old.repartition(5), old.columns).count() == 0


def test_single_sales_are_not_shuffled(spark):
    """Only repeated sales are compared, and the result equals counting every sale on every sheet."""
    draw, rows = random.Random(4), []
    for at in range(3000):
        rows.append((draw.choice("fg"), draw.choice(["Year 2009-2010", "Year 2010-2011"]), at, None if at % 50 == 0 else str(at if at % 10 else at % 70),
                     "x", None, 1, None, math.nan if at % 20 == 0 else 1.0, None, "UK"))
    rows += rows[::90]
    kind = ("source_file string, source_sheet string, row_number long, invoice string, stock_code string, description string, "
            "quantity long, invoice_date timestamp_ntz, price double, customer_id string, country string")
    table = spark.createDataFrame(rows, kind)
    sheets = defaultdict(Counter)
    single = {row[:3]: (row[0], *map(str, row[3:])) for row in rows}
    for place, sale in single.items():
        sheets[sale][place[1]] += 1
    kept = sorted(place for place, sale in single.items() if place[1] == min(sheets[sale], key=lambda name: (-sheets[sale][name], name)))
    assert sorted(tuple(row[:3]) for row in prepare.deduplicated(table).collect()) == kept
    sale = F.xxhash64("source_file", *prepare.SALE)
    passed, compared = codes.split_by_codes(table, sale, codes.repeated(table.select(sale.alias("code"))))
    often = Counter((row[0], *map(str, row[3:])) for row in rows)
    assert passed.count() + compared.count() == len(rows)
    assert sum(count for count in often.values() if count > 1) <= compared.count() < len(rows) / 3


def test_repeated_sales_are_read_and_compared_once(spark, tmp_path):
    sale = ("x", "name", 1, dt.datetime(2011, 1, 1), 1.0, None, "UK")
    rows = [(file, sheet, at, str(at % 40) if at % 7 else None, *sale) for file in ("f", None)
            for sheet in ("Year 2009-2010", "Year 2010-2011") for at in range(60)]
    kind = ("source_file string, source_sheet string, row_number long, invoice string, stock_code string, description string, "
            "quantity long, invoice_date timestamp_ntz, price double, customer_id string, country string")
    spark.createDataFrame(rows + rows[::9], kind).write.parquet(f"{tmp_path}/lines")
    lines = spark.read.parquet(f"{tmp_path}/lines")

    def scans(table) -> int:
        return table._jdf.queryExecution().executedPlan().toString().count("FileScan")

    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else the plan shows what is shared only after it ran
    try:
        once, stored = prepare.deduplicated(lines), prepare.deduplicated(lines, read_again=True)
        assert (scans(once), scans(stored)) == (3, 2)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    # Lines of no file are not known to be in the same one, so only copies of a spreadsheet row go.
    kept = {row[:3] for row in rows if row[0] is None or row[1] == "Year 2009-2010"}
    for table in (once, stored, stored):
        found = [tuple(row[:3]) for row in table.collect()]
        assert len(found) == len(kept) and set(found) == kept


def test_sales_of_kept_products_are_not_compared(spark):
    moves = [(str(at % 500), "x", at % 500 == 7) for at in range(2000)]
    table = spark.createDataFrame(moves, "customer string, stock_code string, returned boolean")
    found = returns._of_returned_products(table)
    assert found.where("customer = '7'").count() == 4 and found.count() < 20


def test_only_sales_of_the_period_count(spark):
    """What is left out before copies are removed is what the monthly sums leave out."""
    dates = [None, dt.datetime(2009, 12, 31), dt.datetime(2010, 1, 1), dt.datetime(2010, 3, 31, 23), dt.datetime(2010, 4, 1)]
    lines = spark.createDataFrame([(quantity, at) for quantity in (-1, 0, None, 2) for at in dates], "quantity long, invoice_date timestamp_ntz")
    assert sorted(demand_changes.sold_in(lines, "2010-01", 3).collect()) == [(2, dates[2]), (2, dates[3])]
