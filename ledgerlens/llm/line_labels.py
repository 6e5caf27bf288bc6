"""Content and boilerplate lines, by a linear-chain conditional random field, and the rule which texts to keep.

Each line is scored by measures of its style and by which label the line before it has. The weights are fitted to sequences
that join good and poor texts, so labels change within them as they do where boilerplate stands beside content. Viterbi
decoding then labels the lines of a text as one sequence; a text is kept if most of its word characters stand on content
lines.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ledgerlens.llm.shingles import word_hashes, word_runs
from ledgerlens.llm.site_quality import style
from ledgerlens.llm.udfs import struct_of_text

TRAINING_ROWS = 2500  # most labelled texts that the fit looks at
TRAINING_LINES = 32  # of each sequence in the fit
CONTENT_SHARE = 0.5
LEAST_WORDS = 10
WINDOW_WORDS = 5
REPEATED_PERCENT = 20
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"


@dataclass(frozen=True)
class LineModel:
    """Weights of the style of a content line, and scores of label after label (0 boilerplate, 1 content)."""

    style: tuple[float, ...]
    follows: tuple[tuple[float, float], tuple[float, float]]


def _lines(text: str | None) -> list[tuple[str, bool]]:
    """The lines that have a word, each with whether it equals an earlier one."""
    seen, found = set(), []
    for line in (text or "").split("\n"):
        if line.strip(SPACES):
            found.append((line, line in seen))
            seen.add(line)
    return found


def measures(text: str | None) -> list[list[float]]:
    """Measures of style of each line that has a word, and whether it repeats an earlier one."""
    return [[*style(line), float(repeated)] for line, repeated in _lines(text)]


def fit(texts: list[tuple[list[list[float]], int]], steps: int = 150, penalty: float = 1.0) -> LineModel:
    """Maximises the penalised likelihood of the line labels, with forward and backward sums over all sequences.

    `texts` are given by the measures of their lines and their label. They are joined in the given order, which should
    mix the labels, and cut into sequences.
    """
    width = len(style("")) + 1
    lines = [(line, label) for text, label in texts for line in text]
    if not lines:
        return LineModel((1.0,) + (0.0,) * (width - 1), ((0.0, 0.0), (0.0, 0.0)))
    shape = -(-len(lines) // TRAINING_LINES), TRAINING_LINES
    spare = shape[0] * shape[1] - len(lines)
    measures = np.array([line for line, _ in lines] + [[0.0] * width] * spare).reshape(*shape, width).transpose(1, 0, 2)
    labels = np.array([label for _, label in lines] + [0] * spare).reshape(shape).T
    present = (np.arange(shape[0] * shape[1]) < len(lines)).reshape(shape).T
    both = present[1:] & present[:-1]
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[:-1][both], labels[1:][both]), 1)
    weights, follows = np.zeros(width), np.zeros((2, 2))
    speed, size = np.zeros(width + 4), np.zeros(width + 4)
    for step in range(1, steps + 1):
        scores = np.stack([np.zeros(present.shape), measures @ weights], axis=-1)
        ahead, behind = scores.copy(), np.zeros_like(scores)
        for line in range(1, TRAINING_LINES):
            ahead[line] += np.logaddexp.reduce(ahead[line - 1][:, :, None] + follows, axis=1)
        for line in range(TRAINING_LINES - 2, -1, -1):
            after = np.logaddexp.reduce(follows + (scores[line + 1] + behind[line + 1])[:, None, :], axis=2)
            behind[line] = np.where(present[line + 1][:, None], after, 0)
        joint = ahead + behind
        chance = np.exp(joint[:, :, 1] - np.logaddexp.reduce(joint, axis=2)) * present
        pairs = ahead[:-1, :, :, None] + follows + (scores[1:] + behind[1:])[:, :, None, :]
        pairs = np.exp(pairs - np.logaddexp.reduce(pairs, axis=(2, 3), keepdims=True)) * both[:, :, None, None]
        slope = np.concatenate((
            np.einsum("ls,lsw->w", labels * present - chance, measures) - penalty * weights,
            (seen - pairs.sum(axis=(0, 1)) - penalty * follows).ravel()))
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        change = 0.2 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-9)
        weights, follows = weights + change[:width], follows + change[width:].reshape(2, 2)
    return LineModel(tuple(weights.tolist()), tuple(map(tuple, follows.tolist())))


def viterbi(model: LineModel, scores: list[float]) -> list[int]:
    """The best sequence of labels for lines whose content scores are given; ties go to content."""
    (boiler_boiler, boiler_content), (content_boiler, content_content) = model.follows
    boiler, content, came = 0.0, 0.0, []
    for number, score in enumerate(scores):
        if number:
            to_boiler, to_content = content + content_boiler >= boiler + boiler_boiler, \
                content + content_content >= boiler + boiler_content
            came.append((to_boiler, to_content))
            boiler, content = ((content + content_boiler if to_boiler else boiler + boiler_boiler),
                               (content + content_content if to_content else boiler + boiler_content))
        content += score
    labels = [int(content >= boiler)] if scores else []
    for origin in reversed(came):
        labels.append(int(origin[labels[-1]]))
    return labels[::-1]


def _judge(model: LineModel) -> Callable[[str | None], tuple]:
    def judge(text: str | None) -> tuple:
        text = text or ""
        hashes = word_hashes(text, fold_case=False)
        word_chars = len(text) - sum(map(text.count, SPACES))
        repeated = 0
        if len(hashes) > WINDOW_WORDS:
            _, which, counts = np.unique(word_runs(hashes, WINDOW_WORDS), return_inverse=True, return_counts=True)
            twice = np.concatenate((np.zeros(WINDOW_WORDS), np.cumsum(counts[which] > 1)))
            twice = np.concatenate((twice, np.full(WINDOW_WORDS - 1, twice[-1])))
            repeated = int(np.count_nonzero(twice[WINDOW_WORDS:] - twice[:-WINDOW_WORDS]))
        lines = _lines(text)
        labels = viterbi(model, [sum(map(float.__mul__, model.style, [*style(line), float(again)]))
                                 for line, again in lines])
        sizes = [len(line) - sum(map(line.count, SPACES)) for line, _ in lines]
        share = sum(size for size, label in zip(sizes, labels) if label) / word_chars if word_chars else 0.0
        failed = len(hashes) < LEAST_WORDS or 100 * repeated > REPEATED_PERCENT * len(hashes)
        return (len(hashes), word_chars, sum(map(text.count, SYMBOLS)), sum(again for _, again in lines), repeated,
                labels, share, failed, not failed and share >= CONTENT_SHARE)

    return judge


def line_quality(model: LineModel) -> Callable[..., Column]:
    """A column function: text to a struct of counts, line labels, the share of content and whether to keep the text.

    `line_labels` has one entry for each line with a word (1 content, 0 boilerplate). `base_failed` marks texts of fewer
    than ten words, or with over a fifth of the words in runs of five that occur twice or more. Null counts as empty.
    """
    counts = {name: pa.int64() for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")}
    return struct_of_text(lambda: _judge(model), **counts, line_labels=pa.list_(pa.int32()),
                          content_share=pa.float64(), base_failed=pa.bool_(), kept=pa.bool_())


def train(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text",
          label: str = "quality") -> LineModel:
    """Fits a model to at most TRAINING_ROWS labelled rows of `docs`, chosen and ordered by a hash of their ids.

    The driver gets the measures of their lines, not their texts.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(id).isNotNull())
    chosen = (known.select(F.col(id).alias("_id"), F.col(label).cast("int").alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id", "_label").limit(TRAINING_ROWS))
    rows = docs.select(F.col(id).alias("_id"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_id")
    measured = struct_of_text(lambda: lambda content: (measures(content),), lines=pa.list_(pa.list_(pa.float64())))
    found = rows.select(F.xxhash64("_id").alias("order"), measured("_text")["lines"].alias("lines"), "_label")
    return fit([(lines, int(good)) for _, lines, good in sorted(map(tuple, found.collect()))])
