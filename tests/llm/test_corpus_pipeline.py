"""The stages of the corpus pipeline on small made-up tables with odd rows."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.test_corpus_operators import ODD_TEXTS, prose

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, component string, _quality string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good, poor and toxic texts, copies, a leaked benchmark passage and rows with nulls; the insult is invented."""
    base = str(tmp_path_factory.mktemp("corpus"))
    good = [prose(n, 60) + "." for n in range(80)]
    poor = [" ".join(f"{word.upper()} $$ ||" for word in prose(n, 40).split()) for n in range(200, 240)]
    toxic = [f"{prose(n, 30)}. {prose(n + 1, 4)} zorkface {prose(n + 2, 3)}. {prose(n + 3, 30)}." for n in range(300, 340)]
    more = [good[0], good[1] + " end", f"{prose(500, 30)} {prose(77_000, 20)} {prose(501, 30)}", *ODD_TEXTS]
    texts = good + poor + toxic + more
    rows = [(n, text, "en", "here", 1, "x", None) for n, text in enumerate(texts)]
    rows += [(None, prose(600, 60), None, None, None, None, None), (5, good[5], None, None, None, "y", "z")]
    labels = [(n, int(not 80 <= n < 120), int(120 <= n < 160)) for n in range(160)] + [(None, 1, 1), (3, None, None)]
    tables = {"documents": spark.createDataFrame(rows, DOCUMENTS),
              "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
              "benchmark": spark.createDataFrame([("a", prose(77_000, 20)), (None, None)], "item_id string, text string")}
    for name, table in tables.items():
        table.write.parquet(f"{base}/{name}.parquet")
        table.limit(0).write.parquet(f"{base}/empty/{name}.parquet")
    return base


def test_every_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, folder)
        kept[name] = sorted((row.doc_id for row in result.select("doc_id").collect()), key=lambda id: (id is None, id))
        if name != "tokens":
            assert result.columns == docs.columns
            docs = result.checkpoint()
    good = set(range(80))
    assert good <= set(kept["quality"]) and not set(range(80, 120)) & set(kept["quality"])
    assert good <= set(kept["toxicity"]) and not set(range(120, 160)) & set(kept["toxicity"])
    assert {160, 161} <= set(kept["toxicity"]) and not {160, 161} & set(kept["near duplicates"])
    assert good <= set(kept["near duplicates"]) and kept["near duplicates"].count(5) == 1
    assert 162 in kept["near duplicates"] and 162 not in kept["decontamination"]
    assert kept["tokens"] == kept["decontamination"] and None in kept["tokens"]


def test_empty_tables_pass_through(spark, folder):
    assert corpus_pipeline.run(spark, f"{folder}/empty").count() == 0
