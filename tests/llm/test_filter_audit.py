"""The filter audit against a plain Python version that applies every order of the filters to made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from hypothesis import given, strategies as st

from ledgerlens.llm.filter_audit import filter_audit, text_counts

LABELS = "doc_id long, quality int, toxic int"
DOCS = "doc_id long, text string, lang string, counts int, digest string, failed int"


def plain_counts(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return (len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall(r"[#$%&*|]", text)))


@given(st.text(st.sampled_from("aB\t \né漢\U0001F600\x00#|\x1f"), max_size=60))
def test_counts_of_one_text(text):
    assert text_counts(text.encode()) == plain_counts(text)


def test_counts_across_blocks():
    text = "Ab é#" * 120_000 + " end " + "x" * 600_000
    assert text_counts(text.encode()) == plain_counts(text)
    assert text_counts(None) == (0, 0, 0, 0, 0)


def failed_filters(rows) -> dict[int, set[str]]:
    failed = {}
    for id, text, _ in rows:
        words, distinct, capitals, points, symbols = plain_counts(text or "")
        failed[id] = {letter for letter, fails in [
            ("A", words < 100), ("B", 100 * distinct < 80 * words), ("C", 100 * capitals > 10 * points),
            ("D", symbols > 0), ("E", any((other or "") == (text or "") and smaller < id for smaller, other, _ in rows))]
            if fails}
    return failed


def test_every_order_matches_plain_filters(spark):
    draw = random.Random(1)
    texts = [" ".join(draw.choices("abcdefghij", k=2)[0] * draw.randint(1, 3) + str(draw.randint(0, spread))
                      for _ in range(length)) + end
             for length in (5, 100, 130) for spread in (9, 99_999) for end in ("", " #", " " + "X" * 300)]
    rows = [(number, draw.choice([*texts, None, ""]), draw.choice(["en", "de", None, ""])) for number in range(150)]
    labels = [(number, draw.choice([0, 1, None]), draw.randint(0, 1)) for number in range(0, 150, 2)]
    docs = spark.createDataFrame([(*row, 1, "x", 2) for row in rows], DOCS)
    found = {tuple(row[:3]): tuple(row[3:]) for row in
             filter_audit(docs, spark.createDataFrame(labels, LABELS)).collect()}

    failed, marks = failed_filters(rows), {id: (quality == 1, toxic == 1) for id, quality, toxic in labels}
    expected, shapley = {}, Counter()
    for part in {row[2] or "" for row in rows}:
        ids = [row[0] for row in rows if (row[2] or "") == part]
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, letter in enumerate(order):
                failing = {id for id in ids if letter in failed[id]}
                removed = failing & left
                left -= removed
                shapley[part, letter] += len(removed)
                expected[part, "".join(order), step + 1] = (
                    len(left), len(removed), len(failing) - len(removed), sum(failed[id] == {letter} for id in ids),
                    sum(marks.get(id, (False, False))[0] for id in removed),
                    sum(marks.get(id, (False, False))[1] for id in removed))
    assert found == {key: (*values, shapley[key[0], key[1][key[2] - 1]]) for key, values in expected.items()}


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1), (None, 1, 1)], LABELS)
    rows = [(1, "same", "en"), (1, "same", "en"), (None, "same", "en"), (None, "alone", "en")]
    docs = spark.createDataFrame([(*row, 1, "x", 2) for row in rows], DOCS)
    first = filter_audit(docs, labels).where("filter_order = 'EABCD' and step < 3").orderBy("step").collect()
    assert [(row.kept, row.removed, row.good_lost, row.toxic_lost) for row in first] == [(2, 2, 1, 1), (0, 2, 1, 1)]
    assert filter_audit(docs.limit(0), labels).count() == 0
    assert filter_audit(docs, labels.limit(0)).count() == 600
