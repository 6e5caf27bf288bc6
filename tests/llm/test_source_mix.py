"""Source mixing on made-up documents: targets, the flow of words against its smallest cut, and the chosen documents."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

from ledgerlens.llm.source_mix import mix_sources, route_words, source_targets

DOCS = "doc_id long, text string, source string, size int, key string, members int"


def test_targets_stop_at_the_limit():
    assert source_targets({"b": 100, "a": 100, None: 100}, Fraction(450), (3, 1, 2), 2) == {
        "a": 200, "b": Fraction(250, 3), None: Fraction(500, 3)}
    assert source_targets({"a": 0, "b": 10}, Fraction(15), (3, 1, 2), 2) == {"a": 0, "b": 15}
    assert source_targets({}, Fraction(0), (3, 1, 2), 2) == {}


def smallest_cut(groups, quotas, copies):
    """The most words that groups can give to the quotas if each gives its words `copies` times."""
    names = list(quotas)
    return min(sum(quotas[name] for name in names if name not in cut)
               + copies * sum(size for members, size in groups if set(members) & set(cut))
               for length in range(len(names) + 1) for cut in combinations(names, length))


def test_flow_fills_quotas_with_the_fewest_repeats():
    draw = random.Random(2)
    for _ in range(300):
        names = "abcde"[:draw.randint(1, 5)]
        groups = [(tuple(sorted(draw.sample(names, draw.randint(1, len(names))))), draw.randint(0, 9))
                  for _ in range(draw.randint(1, 6))]
        quotas = {name: draw.randint(0, 15) for name in names}
        taken = route_words(groups, quotas, 3)
        for copies in (1, 2, 3):  # whatever fits into the first copies is never taken from later ones
            assert sum(min(words, copies * size) for words, (_, size) in zip(taken, groups)) == smallest_cut(
                groups, quotas, copies)


def documents(spark, rows):
    return spark.createDataFrame([(id, text, source, 1, "x", 1) for id, text, source in rows], DOCS)


def test_documents_meet_their_targets(spark):
    draw = random.Random(4)
    rows = [(number, "word " * int(draw.paretovariate(0.8) * 5 % 3000), draw.choice(["a", "a", "b", "c", "d", None]))
            for number in range(3000)]
    rows += [(3000, None, "a"), (3001, "", "e"), (3002, " \t", None)]
    found = {row.doc_id: row for row in mix_sources(documents(spark, rows)).collect()}
    assert {id: row.size for id, row in found.items()} == {id: len((text or "").split()) for id, text, _ in rows}
    for source in ["a", "b", "c", "d", "e", None]:
        ids = [id for id, _, name in rows if name == source]
        [(name, size, target)] = {tuple(found[id].sources[0]) for id in ids}
        assert name == source and size == sum(found[id].size for id in ids)
        assert abs(sum(found[id].size * found[id].copies for id in ids) - target) <= 5
    assert all(0 <= row.copies <= 2 for row in found.values())
    again = mix_sources(documents(spark, rows[::-1]).repartition(5)).collect()
    assert {row.doc_id: row.copies for row in again} == {id: row.copies for id, row in found.items()}
    other = mix_sources(documents(spark, rows), seed=1).collect()
    assert {row.doc_id: row.copies for row in other} != {id: row.copies for id, row in found.items()}


def test_documents_of_several_sources(spark):
    rows = [(id, "word " * 10, "a" if id < 50 else "a b" if id < 70 else "b") for id in range(100)]
    several = documents(spark, [*rows, (100, "one", None)]).selectExpr("doc_id", "text", "split(source, ' ') as source")
    found = mix_sources(several, weights=(1, 3), share=0.6).collect()
    taken = {id: row.size * row.copies for id, row in ((row.doc_id, row) for row in found)}
    assert sum(taken.values()) == 600 and max(taken.values()) == 10  # nothing repeats, as words of both sources go to b
    assert sum(taken[id] for id in range(50, 100)) >= 450
    assert taken[100] == 0


def test_no_documents(spark):
    assert mix_sources(documents(spark, [])).count() == 0
