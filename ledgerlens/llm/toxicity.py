"""Toxic texts and the sentences that make them so, learned from labels of whole texts.

Every sentence gets a probability from the weights of its words and word beginnings. A text is toxic if any sentence is:
the sentence probabilities are combined by noisy-or, 1 - (1 - p1)(1 - p2)..., and the weights are fitted so that this
agrees with the labels. The fit thereby finds out which sentences are to blame, although no sentence is labelled.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from sys import intern

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ledgerlens.llm.udfs import struct_of_text

TRAINING_ROWS = 4000  # most labelled texts that the fit looks at
REJECT_FROM = 0.3
BEGINNINGS = 4, 5, 6  # letters; they catch inflected forms

_SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")
_WORD = re.compile(r"[^\W\d_]+")


def _features(word: str) -> list[str]:
    return [word, *(word[:size] + "*" for size in BEGINNINGS if len(word) >= size)]


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of words and word beginnings, and the log-odds that they add to; sentences with none of them are clean."""

    weights: dict[str, float]
    bias: float


def _telling(texts: Iterable[tuple[set[str], int]], rate: float) -> dict[str, int]:
    """Features that are far more frequent in toxic texts than their share `rate` suggests (a likelihood ratio of 12)."""
    toxic, all_texts = Counter(), Counter()
    for features, label in texts:
        all_texts.update(features)
        if label:
            toxic.update(features)
    kept = []
    for feature, hits in toxic.items():
        total = all_texts[feature]
        rest = total - hits
        if hits <= total * rate:
            continue
        ratio = 2 * (hits * math.log(hits / (total * rate))
                     + (rest * math.log(rest / (total * (1 - rate))) if rest else 0))
        if ratio >= 12:
            kept.append(feature)
    return {feature: number for number, feature in enumerate(sorted(kept))}


def fit(rows: Iterable[tuple[str | None, int]], steps: int = 400, penalty: float = 0.02) -> ToxicityModel:
    """Fits the weights to (text, label) rows by gradient ascent on the noisy-or likelihood."""
    texts = [([[intern(word) for word in _WORD.findall(sentence.lower())] for sentence in _SENTENCE.findall(text or "")],
              int(label)) for text, label in rows]
    labels = np.array([label for _, label in texts], float)
    index = _telling((({feature for word in set().union(*sentences) for feature in _features(word)}, label)
                      for sentences, label in texts), labels.mean() if len(labels) else 0.0)
    known = {word: [index[x] for x in _features(word) if x in index]
             for word in {word for sentences, _ in texts for words in sentences for word in words}}
    owner, sentence, feature = [], [], []
    for number, (sentences, _) in enumerate(texts):
        for words in sentences:
            hits = [at for word in words for at in known[word]]
            if hits:
                feature += hits
                sentence += [len(owner)] * len(hits)
                owner.append(number)
    owner, sentence, feature = (np.array(x, np.int64) for x in (owner, sentence, feature))
    if not index:
        return ToxicityModel({}, -12.0)
    values = np.append(np.full(len(index), 2.0), -10.0)  # the last one is the bias
    speed, size = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        logits = values[-1] + np.bincount(sentence, values[feature], len(owner))
        chance = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
        clean = np.exp(np.bincount(owner, np.log1p(-np.minimum(chance, 1 - 1e-12)), len(labels)))
        blame = np.where(labels == 1, clean / np.maximum(1 - clean, 1e-9), -1.0)[owner] * chance
        slope = np.append(np.bincount(feature, blame[sentence], len(index)) - penalty * values[:-1], blame.sum())
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        values += 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-9)
    return ToxicityModel({name: float(values[at]) for name, at in index.items() if abs(values[at]) > 0.05},
                         float(values[-1]))


class _WordWeights(dict):
    """The total weight of a word, remembered up to a bound."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.weights = model.weights

    def __missing__(self, word: str) -> float:
        if len(self) >= 100_000:
            self.clear()
        self[word] = total = sum(self.weights.get(feature, 0.0) for feature in _features(word))
        return total


def _scorer(model: ToxicityModel) -> Callable[[str | None], tuple[float, list[tuple[int, int, float]]]]:
    weights = _WordWeights(model)

    def score(text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        text = text or ""
        if not any(map(weights.__getitem__, _WORD.findall(text.lower()))):
            return 0.0, []
        log_clean, offending = 0.0, []
        for sentence in _SENTENCE.finditer(text):
            found = [weight for weight in map(weights.__getitem__, _WORD.findall(sentence[0].lower())) if weight]
            if not found:
                continue
            logit = model.bias + sum(found)
            chance = 1 / (1 + math.exp(-max(-30.0, min(30.0, logit))))
            log_clean += math.log1p(-min(chance, 1 - 1e-12))
            if chance >= REJECT_FROM:
                offending.append((sentence.start(), sentence.end(), chance))
        return -math.expm1(log_clean), offending

    return score


def toxicity(model: ToxicityModel) -> Callable[..., Column]:
    """A column function: text to a struct of `score` (0 to 1) and `offending` sentences (start, end, score).

    Offsets count characters. Empty and null texts have no sentence and score 0.
    """
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
    return struct_of_text(lambda: _scorer(model), score=pa.float64(), offending=pa.list_(span))


def train(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text",
          label: str = "toxic") -> ToxicityModel:
    """Fits a model to at most TRAINING_ROWS labelled rows of `docs`, chosen by a hash of their ids."""
    known = labels.where(F.col(label).isNotNull() & F.col(id).isNotNull())
    chosen = (known.select(F.col(id).alias("_id"), F.col(label).cast("int").alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id", "_label").limit(TRAINING_ROWS))
    rows = docs.select(F.col(id).alias("_id"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_id")
    return fit(sorted((content or "", int(toxic)) for content, toxic in rows.select("_text", "_label").collect()))
