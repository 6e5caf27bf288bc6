"""Text quality from the text itself and from the site it comes from, by hierarchical empirical Bayes.

A logistic classifier over a few measures of style gives each text a probability of being good. Summed per site and per
section of a site, these probabilities are evidence about the place: a section's rate is shrunk toward its site's rate,
and that toward the rate of the whole corpus, the more the fewer texts there are. How strongly is estimated from how
much sites differ. The odds of a text are its own odds times those of its place, relative to the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ledgerlens.llm.udfs import struct_of_text
from ledgerlens.session import run_folder

TRAINING_ROWS = 6000  # most labelled texts that the fit looks at
KEEP_FROM = 0.5
SYMBOLS = "#*$%&|<>{}=_~^\\"


def style(text: str | None) -> list[float]:
    """Measures of style, each from 0 to about 1: shares of symbols, capitals, bars, digits, repeats and long words."""
    text = text or ""
    words, lines = text.split(), [line for line in text.split("\n") if line.strip()]
    chars, count = max(1, len(text)), max(1, len(words))
    pairs = len(words) - 1
    return [
        1.0,
        math.sqrt(sum(map(text.count, SYMBOLS)) / chars),
        math.sqrt(sum(map(str.isupper, words)) / count),
        math.sqrt(text.count("|") / chars),
        math.sqrt(text.count("!") / chars),
        sum(map(eq, words, words[1:])) / max(1, pairs),
        1 - len(set(words)) / count,
        1 - len(set(lines)) / max(1, len(lines)),
        min(1.0, chars / count / 20),
        min(1.0, math.log1p(len(words)) / 10),
    ]


def fit(rows: list[tuple[list[float], int]], penalty: float = 0.05, steps: int = 25) -> list[float]:
    """Weights of the style measures for (measures, label) rows: logistic regression by Newton's method.

    Without rows all weights are 0, which finds every text as likely good as not and keeps it.
    """
    weights = np.zeros(len(style("")))
    if not rows:
        return weights.tolist()
    measures = np.array([measured for measured, _ in rows])
    labels = np.array([label for _, label in rows], float)
    ridge = penalty * np.eye(len(weights))
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(measures @ weights, -30, 30)))
        slope = measures.T @ (labels - chance) - ridge @ weights
        bend = (measures * (chance * (1 - chance))[:, None]).T @ measures + ridge
        weights += np.clip(np.linalg.solve(bend, slope), -5, 5)
    return weights.tolist()


def text_evidence(weights: list[float]) -> Callable[..., Column]:
    """A column function: text to a struct with `p`, the probability of good quality by the text alone."""

    def judge(text: str | None) -> tuple[float]:
        logit = sum(map(float.__mul__, weights, style(text)))
        return (1 / (1 + math.exp(-max(-12.0, min(12.0, logit)))),)

    return struct_of_text(lambda: judge, p=pa.float64())


def train(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text",
          label: str = "quality") -> list[float]:
    """Fits the weights to at most TRAINING_ROWS labelled rows of `docs`, chosen by a hash of their ids.

    The driver gets the measures of their texts, not the texts.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(id).isNotNull())
    chosen = (known.select(F.col(id).alias("_id"), F.col(label).cast("int").alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id", "_label").limit(TRAINING_ROWS))
    rows = docs.select(F.col(id).alias("_id"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_id")
    measured = struct_of_text(lambda: lambda content: (style(content),), style=pa.list_(pa.float64()))
    return fit(sorted((list(measures), int(good)) for measures, good in rows.select(measured("_text")["style"], "_label").collect()))


def _strength(rates: DataFrame, mean: float) -> float:
    """How many texts the prior is worth, by the method of moments: few if the groups differ much."""
    spread = rates.agg(F.sum((F.col("good") / F.col("n") - mean) ** 2 * F.col("n")), F.sum("n"), F.count("*")).first()
    if not spread[2]:
        return 1.0
    within = mean * (1 - mean)
    between = max(0.0, spread[0] - spread[2] * within) / spread[1]
    return min(1000.0, max(1.0, within / between - 1 if between else 1000.0))


def _stored(table: DataFrame, purpose: str) -> DataFrame:
    """The table, written to a folder of its own and read again."""
    folder = run_folder(table.sparkSession, purpose)
    table.write.parquet(folder)
    return table.sparkSession.read.parquet(folder)


def _log_odds(chance: Column) -> Column:
    return F.log(chance / (1 - chance))


def site_quality(docs: DataFrame, weights: list[float], site: str, section: str, text: str = "text",
                 into: str = "site_quality") -> DataFrame:
    """`docs` with a struct column `into`: `text_p`, `site_p`, `section_p`, the combined `score` and `keep`.

    A text's own evidence does not count for its place. Null sites and sections are places of their own. An existing
    column named `into` is replaced. Empty and null texts are judged like any other by their measures of style.
    """
    own = docs.withColumn(into, text_evidence(weights)(F.col(text))["p"])
    sections = own.groupBy(F.col(site).alias("_site"), F.col(section).alias("_section")).agg(
        F.sum(into).alias("good"), F.count("*").alias("n"))
    sections = _stored(sections, "sections")
    sites = sections.groupBy("_site").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    good, n = sites.agg(F.sum("good"), F.sum("n")).first()
    mean = min(0.999, max(0.001, good / n)) if n else 0.5
    site_worth, section_worth = _strength(sites, mean), _strength(sections, mean)
    places = (sections.join(sites.select(F.col("_site").alias("_of"), F.col("good").alias("site_good"),
                                         F.col("n").alias("site_n")), F.col("_site").eqNullSafe(F.col("_of")))
              .select(F.struct("_site", "_section", "good", "n", "site_good", "site_n").alias("_place")))
    # Read back from files, so Spark knows its size: it goes to every task if it is small; else texts are shuffled to it, and
    # adaptive execution splits the places that hold many of them.
    places = _stored(places, "places")
    place, p = F.col("_place"), F.col(into)
    site_p = (site_worth * mean + place["site_good"] - p) / (site_worth + place["site_n"] - 1)
    section_p = (section_worth * site_p + place["good"] - p) / (section_worth + place["n"] - 1)
    score = 1 / (1 + F.exp(-(_log_odds(p) + _log_odds(section_p) - math.log(mean / (1 - mean)))))
    return (own.join(places, F.col(site).eqNullSafe(place["_site"]) & F.col(section).eqNullSafe(place["_section"]))
            .withColumn(into, F.struct(p.alias("text_p"), site_p.alias("site_p"), section_p.alias("section_p"),
                                       score.alias("score"), (score >= KEEP_FROM).alias("keep")))
            .select(*(docs.columns if into in docs.columns else [*docs.columns, into])))
