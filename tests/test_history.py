"""The demand model with customer history against a row-by-row fit with numpy."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from ledgerlens.operators import history, split

SCHEMA = ("source_file string, source_sheet string, row_number long, price double, country string, quantity long, "
          "customer string, invoice_date timestamp_ntz")


def lines(seed, price=None, quantity=None, customers=("1", "2", "3", None)):
    """Made-up lines in export order; `price` and `quantity` fix these values, the latter in the last rows only."""
    draw, rows = random.Random(seed), []
    for number in range(60):
        day = draw.choice([None, *(dt.datetime(2010, 1, day) for day in range(1, 9))])
        rows.append(("f", "s", number, price or draw.choice([0.1, 2.5, 7.0]), draw.choice("AB"),
                     quantity if quantity and number >= 40 else draw.randint(1, 50), draw.choice(customers), day))
    return rows + rows[-1:] * 3  # the last line landed four times


def brute_scores(rows):
    def past(row):
        earlier = [r[5] for r in rows if row[6] and row[7] and r[6] == row[6] and r[7] and r[7] < row[7]]
        return sum(earlier) / len(earlier) if earlier else 0.0

    cut, y = int(len(rows) * 0.8), np.array([r[5] for r in rows], float)
    plain = np.array([[r[3], r[4] == "A", r[4] == "B"] for r in rows], float)
    spread = ((y[cut:] - y[cut:].mean()) ** 2).sum()

    def r2(predicted):
        return 1 - ((y[cut:] - predicted) ** 2).sum() / spread if spread else 0.0

    both = np.column_stack([plain, [past(r) for r in rows]])
    return [len(rows) - cut, *(r2((x @ np.linalg.lstsq(x, y, rcond=None)[0])[cut:]) for x in (plain, both)), r2(y[:cut].mean())]


@pytest.mark.parametrize("made", [dict(), dict(price=0.1), dict(quantity=7), dict(customers=(None,)),
                                  dict(price=0.1, customers=(None,))])
def test_scores_equal_a_fit_over_all_rows(spark, made):
    rows = lines(5, **made)
    table = spark.createDataFrame(rows, SCHEMA)
    last = split.last_head_line(table)
    orders = history.order_moments(table.withColumn("part", split.split_part(table, last)), last["head_copies"])
    found = history.compare_with_history(orders).collect()
    assert len(found) == 1 and list(found[0])[:4] == pytest.approx(brute_scores(rows), abs=1e-9)
    assert found[0].passed == (found[0].history_r2 >= found[0].baseline_r2)


def test_customer_numbers_lose_their_decimal(spark):
    table = spark.createDataFrame([("123456.0",), ("123456",), ("1.05",), (None,)], "c string")
    assert [r[0] for r in table.select(history.customer_number("c")).collect()] == ["123456", "123456", "1.05", None]
