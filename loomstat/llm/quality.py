"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad.  Its features describe its own characters and words and those of the lines
before and after it; transition weights let neighbours agree.  A document's quality is the
probability of "good", by forward-backward, averaged over its lines by length and then calibrated
on the labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_DOCUMENTS = 4000
STEPS, RATE, RIDGE = 150, 0.3, 1e-4
MOST_CELLS = 1 << 18
OWN = 8  # features of a line itself, without the constant


def character_classes() -> np.ndarray:
    """1 upper case, 2 lower case, 3 digit, 4 space, 5 sentence mark, 0 other, for characters below 0x250."""
    kinds = np.zeros(0x251, np.uint8)
    for code in range(0x250):
        c = chr(code)
        kinds[code] = (1 if c.isupper() else 2 if c.isalpha() else 3 if c.isdigit() else 4 if c.isspace()
                       else 5 if c in ".,;:'\"()?-" else 0)
    kinds[0x250] = 2  # letters of other scripts
    return kinds


CLASSES = character_classes()


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(lines x OWN features, line lengths); an empty text is one empty line."""
    lines = text.split("\n")
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    points = np.frombuffer((text + "\n").encode("utf-32-le", "surrogatepass"), "<u4")
    kinds = CLASSES[np.minimum(points, 0x250)]
    starts = np.cumsum(lengths + 1) - lengths - 1
    other, upper, lower, digit, _, mark = (np.add.reduceat(kinds == k, starts, dtype=np.float64) for k in range(6))
    words = np.zeros((len(lines), 2))
    for i, line in enumerate(lines):
        parts = line.split()
        words[i] = len(parts), sum(map(str.__eq__, parts, parts[1:]))
    n, letters, number = np.maximum(1, lengths), np.maximum(1, upper + lower), np.maximum(1, words[:, 0])
    features = np.stack([
        np.minimum(1, 10 * other / n), np.minimum(1, 2 * upper / letters), np.minimum(1, 4 * digit / n),
        np.minimum(1, 10 * mark / n), np.minimum(1, 3 * words[:, 1] / number), np.minimum(1, letters / number / 12),
        np.log1p(lengths) / 8, lengths == 0], axis=1)
    return features, np.maximum(1, lengths)


def with_neighbours(own: np.ndarray) -> np.ndarray:
    """A constant, the line's own features, and those of the lines before and after it."""
    edge = np.zeros((1, own.shape[1]))
    return np.hstack([np.ones((len(own), 1)), own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge])])


def marginals(scores: np.ndarray, there: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over padded documents.

    ``scores`` (documents x lines) favour good over bad, ``there`` marks real lines, ``steps`` (2 x 2)
    are transition scores.  Returns P(good) of each line and the expected transitions, summed.
    """
    rows, lines = scores.shape
    emit = np.stack([np.ones_like(scores), np.exp(np.clip(scores, -30, 30))], axis=2)
    emit /= emit.sum(2, keepdims=True)
    step = np.exp(np.clip(steps, -10, 10))
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    forward[:, 0] = emit[:, 0]
    for t in range(1, lines):
        now = (forward[:, t - 1] @ step) * emit[:, t]
        forward[:, t] = np.where(there[:, t, None], now / now.sum(1, keepdims=True), forward[:, t - 1])
    for t in range(lines - 2, -1, -1):
        now = (emit[:, t + 1] * backward[:, t + 1]) @ step.T
        backward[:, t] = np.where(there[:, t + 1, None], now / now.sum(1, keepdims=True), 1.0)
    good = forward * backward
    pairs = forward[:, :-1, :, None] * step * (emit * backward)[:, 1:, None, :]
    pairs *= there[:, 1:, None, None] / np.maximum(1e-300, pairs.sum((2, 3), keepdims=True))
    return good[:, :, 1] / good.sum(2), pairs.sum((0, 1))


def padded(documents: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Documents of like length together: their positions and which padded lines are real."""
    sizes = np.array([len(d) for d in documents])
    order, start = np.argsort(sizes, kind="stable"), 0
    while start < len(order):
        end = start + 1
        while end < len(order) and (end - start + 1) * sizes[order[end]] <= MOST_CELLS and (
                sizes[order[end]] <= 2 * sizes[order[start]]):
            end += 1
        part = order[start:end]
        yield part, np.arange(sizes[part].max()) < sizes[part][:, None]
        start = end


@dataclass
class LineModel:
    weights: np.ndarray
    steps: np.ndarray
    slope: float = 8.0
    centre: float = 0.5

    def good_share(self, documents: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Length-weighted probability of good lines, for (features, lengths) of each document."""
        shares = np.zeros(len(documents))
        scores = [with_neighbours(own) @ self.weights for own, _ in documents]
        for part, there in padded(scores):
            grid, lengths = np.zeros(there.shape), np.zeros(there.shape)
            grid[there] = np.concatenate([scores[i] for i in part])
            lengths[there] = np.concatenate([documents[i][1] for i in part])
            shares[part] = (marginals(grid, there, self.steps)[0] * lengths).sum(1) / lengths.sum(1)
        return shares

    def quality(self, documents: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        return 1 / (1 + np.exp(-self.slope * (self.good_share(documents) - self.centre)))


def climb(inputs: list[np.ndarray], lines: list[np.ndarray]) -> LineModel:
    """The field that best explains the labels of all lines, by gradient ascent."""
    groups = []
    for part, there in padded(inputs):
        x, y = np.zeros((*there.shape, inputs[0].shape[1])), np.zeros(there.shape)
        x[there], y[there] = np.concatenate([inputs[i] for i in part]), np.concatenate([lines[i] for i in part])
        both = there[:, 1:]
        moves = [[(both & (y[:, :-1] == a) & (y[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)]
        groups.append((x, there, y, np.array(moves)))
    model = LineModel(np.zeros(inputs[0].shape[1]), np.zeros((2, 2)))
    total = sum(map(len, lines))
    mean, spread = 0.0, 0.0
    for step in range(1, STEPS + 1):
        weights, steps = -RIDGE * model.weights, -RIDGE * model.steps
        for x, there, y, moves in groups:
            good, pairs = marginals(x @ model.weights, there, model.steps)
            weights = weights + np.tensordot((y - good) * there, x, 2) / total
            steps = steps + (moves - pairs) / total
        gradient = np.concatenate([weights, steps.ravel()])
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient ** 2
        change = RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
        model.weights, model.steps = model.weights + change[:-4], model.steps + change[-4:].reshape(2, 2)
    return model


def fit(documents: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> LineModel:
    """Fit the field to documents of known quality, then calibrate.

    Lines first carry their document's label.  Lines of bad documents that look good by themselves
    are then relabelled, but for the worst line of each, and the field is fitted again.
    """
    inputs = [with_neighbours(own) for own, _ in documents]
    lines = [np.full(len(x), label) for x, label in zip(inputs, labels)]
    alone = [x[:, :1 + OWN] for x in inputs]
    first = climb(alone, lines)
    for x, y, label in zip(alone, lines, labels):
        if label == 0:
            score = x @ first.weights
            y[(score > 0) & (score > score.min())] = 1
    model = climb(inputs, lines)
    share = model.good_share(documents)
    if 0 < labels.sum() < len(labels):
        cuts = np.linspace(0.02, 0.98, 97)
        errors = np.array([((share < c) & (labels == 1)).mean() + ((share >= c) & (labels == 0)).mean() for c in cuts])
        model.centre = float(cuts[errors == errors.min()].mean())
    return model


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "quality",
          sample: int = SAMPLE_DOCUMENTS) -> LineModel:
    """Fit a model on at most ``sample`` labelled documents, chosen by a hash of their texts.

    Only line features and labels reach the driver.  Rows with a null text or label are left out; with
    no rows at all the model finds every document neither good nor bad (0.5).
    """
    chosen = (labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("double").alias("label"))
              .where("text is not null and label is not null")
              .orderBy(F.xxhash64("text"), "label").limit(sample))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [line_features(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [pa.array([own.astype("<f4").tobytes() for own, _ in made], pa.binary()),
                 pa.array([lengths.astype("<i8").tobytes() for _, lengths in made], pa.binary()),
                 batch.column("label")], names=["own", "lengths", "label"])

    rows = chosen.mapInArrow(features, "own binary, lengths binary, label double").collect()
    if not rows:
        return LineModel(np.zeros(1 + 3 * OWN), np.zeros((2, 2)))
    documents = [(np.frombuffer(r.own, "<f4").reshape(-1, OWN).astype(float), np.frombuffer(r.lengths, "<i8"))
                 for r in rows]
    return fit(documents, np.array([r.label for r in rows]))


def score_quality(df: DataFrame, model: LineModel, text_col: str = "text") -> DataFrame:
    """All rows and columns with their ``score`` from 0 (bad) to 1 (good), replacing a column of that name.

    A null text is an empty one, which is scored like any other: as one empty line.
    """
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.quality([line_features(text.as_py() or "") for text in texts]))

    return df.withColumn("score", score(F.col(text_col)))
