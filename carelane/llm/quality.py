"""Tell good documents from junk by co-training two classifiers.

One classifier sees a text's content (its pattern of character classes and its repetitions), the other only
the page's metadata (source, language, length). Over some rounds, each labels documents that nobody has
labelled, and those it is sure of join the other's training data. Then both are calibrated on labelled
documents that were held back, and their combination scores every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelane.llm.hashing import shingle_sets, text_slices, word_hashes

#: Labelled documents that the classifiers are fitted and calibrated on, about; up to here, every label counts.
LABELLED_DOCUMENTS = 40_000
#: Documents without a label that the classifiers exchange, about.
OTHER_DOCUMENTS = 40_000
ROUNDS = 4
#: A classifier passes on labels that are right this often on held-back documents.
SURE = 0.99
#: Of the good held-back documents, at most this share may fall below the cut.
LOST_GOOD = 0.001
#: The cut is never above this score, however far apart good documents and junk are.
MOST_CUT = 0.3

#: Rows whose features are held at once while a classifier is fitted.
FITTED_ROWS = 4096

_CLASSES = 8
_METADATA = 96


def _byte_classes() -> np.ndarray:
    kinds = np.full(256, 7, np.int64)  # beyond ASCII
    kinds[:128] = 6  # other marks
    kinds[[ord(c) for c in ".,;:!?'\"-()"]] = 5
    kinds[9:14], kinds[32], kinds[48:58], kinds[65:91], kinds[97:123] = 4, 3, 2, 1, 0
    return kinds


_KINDS = _byte_classes()


def content_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row per text: shares of class pairs of neighbouring bytes, word repetition, word length and size."""
    sizes = np.diff(offsets)
    text = np.repeat(np.arange(len(sizes)), sizes)
    kinds = _KINDS[data]
    pairs = text[1:] * _CLASSES**2 + kinds[:-1] * _CLASSES + kinds[1:]
    pairs = np.bincount(pairs[text[1:] == text[:-1]], minlength=len(sizes) * _CLASSES**2).reshape(len(sizes), -1)
    words, counts = word_hashes(data, offsets)
    owner = np.repeat(np.arange(len(counts)), counts)
    again = np.bincount(owner[1:][(words[1:] == words[:-1]) & (owner[1:] == owner[:-1])], minlength=len(counts))
    different = shingle_sets(data, offsets, 1)[1]
    n = np.maximum(counts, 1)
    rest = [again / n, different / n, different / np.sqrt(n), np.log1p(sizes / n), np.log1p(counts)]
    return np.column_stack([np.sqrt(pairs / np.maximum(sizes, 1)[:, None]), *rest]).astype(np.float32)


def metadata_places(source: np.ndarray, lang: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A row per document: where its source, language and length class stand among the metadata features."""
    return np.column_stack([source % 64, 64 + lang % 16, 80 + np.minimum(np.log2(size + 1.0), 15)]).astype(np.uint8)


def _features(rows: np.ndarray) -> np.ndarray:
    """Features as doubles; metadata places become a 1 in each place."""
    if rows.dtype != np.uint8:
        return rows.astype(float)
    out = np.zeros((len(rows), _METADATA))
    out[np.arange(len(rows))[:, None], rows] = 1
    return out


@dataclass
class Logistic:
    """A logistic regression over standardised features, which are made for some rows at a time."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, view: np.ndarray, rows: np.ndarray, good: np.ndarray, penalty: float = 1.0) -> Logistic:
        """Learn ``good`` for these rows of a view, by Newton's method; an L2 penalty keeps separable data finite."""
        blocks = [slice(at, at + FITTED_ROWS) for at in range(0, len(rows), FITTED_ROWS)]
        mean = sum(_features(view[rows[b]]).sum(0) for b in blocks) / len(rows)
        scale = np.sqrt(sum(((_features(view[rows[b]]) - mean) ** 2).sum(0) for b in blocks) / len(rows)) + 1e-3
        weights = np.zeros(len(mean) + 1)
        for _ in range(25):
            slope, curve = -penalty * weights, penalty * np.eye(len(weights))
            for b in blocks:
                x = np.column_stack([(_features(view[rows[b]]) - mean) / scale, np.ones(len(rows[b]))])
                p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
                slope += x.T @ (good[b] - p)
                curve += (x * (p * (1 - p))[:, None]).T @ x
            step = np.linalg.solve(curve, slope)
            weights += step
            if np.abs(step).max() < 1e-4:
                break
        return cls(mean, scale, weights)

    def logit(self, view: np.ndarray) -> np.ndarray:
        blocks = (view[at : at + FITTED_ROWS] for at in range(0, len(view), FITTED_ROWS))
        return np.concatenate([np.zeros(0), *[(_features(b) - self.mean) / self.scale @ self.weights[:-1] + self.weights[-1] for b in blocks]])


@dataclass
class QualityModel:
    """Both views, their calibrated combination, and the score below which a document is rejected."""

    content: Logistic | None = None
    metadata: Logistic | None = None
    combined: Logistic | None = None
    cut: float = 0.0

    def scores(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        if self.combined is None:
            return np.ones(len(content))
        views = np.column_stack([self.content.logit(content), self.metadata.logit(metadata)])
        return 1 / (1 + np.exp(-np.clip(self.combined.logit(np.clip(views, -20, 20)), -30, 30)))


def _sure(scores: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Scores from which on, and down to which, held-back documents have the predicted label."""
    order = np.argsort(scores)
    scores, good = scores[order], good[order]
    above = np.cumsum(good[::-1])[::-1] / np.arange(len(good), 0, -1)
    below = np.cumsum(~good) / np.arange(1, len(good) + 1)
    enough = min(20, len(good) // 4)
    high = np.flatnonzero((above >= SURE)[: len(good) - enough])
    low = np.flatnonzero((below >= SURE)[enough:]) + enough
    return (scores[high[0]] if len(high) else np.inf), (scores[low[-1]] if len(low) else -np.inf)


def co_train(content: np.ndarray, metadata: np.ndarray, label: np.ndarray) -> QualityModel:
    """Fit both views; ``label`` is 1 for good, 0 for junk and -1 where unknown.

    A third of the labelled rows of each kind is held back; the only row of a kind is both held back and learned.
    If one kind has no labels at all there is nothing to tell apart, and the model accepts everything.
    """
    kinds = [np.flatnonzero(label == kind) for kind in (0, 1)]
    if not all(map(len, kinds)):
        return QualityModel()
    held = np.sort(np.concatenate([rows[::3] for rows in kinds]))
    taught = np.sort(np.concatenate([np.delete(rows, np.s_[::3]) if len(rows) > 1 else rows for rows in kinds]))
    views, unknown = (content, metadata), np.flatnonzero(label < 0)
    rows, labels = [taught, taught], [label[taught], label[taught]]
    for step in range(ROUNDS + 1):
        models = [Logistic.fit(view, r, y) for view, r, y in zip(views, rows, labels, strict=True)]
        if step == ROUNDS:
            break
        for own, other in ((0, 1), (1, 0)):
            high, low = _sure(models[own].logit(views[own][held]), label[held] == 1)
            scores = models[own].logit(views[own][unknown])
            new = np.concatenate([unknown[scores >= high], unknown[scores <= low]])
            rows[other] = np.concatenate([taught, new])
            labels[other] = np.concatenate([label[taught], np.repeat([1, 0], [np.sum(scores >= high), np.sum(scores <= low)])])
    both = np.column_stack([np.clip(m.logit(v[held]), -20, 20) for m, v in zip(models, views, strict=True)])
    model = QualityModel(*models, Logistic.fit(both, np.arange(len(held)), label[held]))
    good = model.scores(content[held], metadata[held])[label[held] == 1]
    model.cut = min(MOST_CUT, float(np.quantile(good, LOST_GOOD)))
    return model


def _mark(column: Column | str) -> Column:
    """A number for each value; null has one of its own."""
    return F.pmod(F.xxhash64(column), F.lit(2**31))


def _views(texts: pa.Array, source: pa.Array, lang: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    source, lang = source.to_numpy(zero_copy_only=False), lang.to_numpy(zero_copy_only=False)
    for first, data, offsets in text_slices(texts):
        rows = slice(first, first + len(offsets) - 1)
        yield content_features(data, offsets), metadata_places(source[rows], lang[rows], np.diff(offsets))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", lang_col: str = "lang") -> QualityModel:
    """Fit on whole documents: up to about ``LABELLED_DOCUMENTS`` with a label and ``OTHER_DOCUMENTS`` without.

    Either kind is thinned by a hash of the ids only above its own bound, so the labels used don't depend on
    how many other documents there are. ``labels`` has ``id_col`` and ``quality`` (1 good, 0 junk); a null label
    is none, and of several the smallest counts. Documents without an id are not learned from.
    """
    known = labels.groupBy(F.col(id_col).alias("id")).agg(F.min("quality").alias("quality")).where("quality is not null")
    marked = docs.select(F.col(id_col).alias("id")).where("id is not null").join(known, "id", "left").select("id", F.coalesce("quality", F.lit(-1)).alias("quality"))
    labelled, others = marked.agg(F.count_if(F.col("quality") >= 0), F.count_if(F.col("quality") < 0)).first()
    share = F.when(F.col("quality") >= 0, LABELLED_DOCUMENTS / max(labelled, 1)).otherwise(OTHER_DOCUMENTS / max(others, 1))
    drawn = marked.where(F.pmod(F.xxhash64("id", F.lit("quality")), F.lit(2**31)) < share * 2**31).distinct()

    @F.arrow_udf("content binary, metadata binary")
    def describe(texts: pa.Array, source: pa.Array, lang: pa.Array) -> pa.Array:
        found = [[row.tobytes() for row in np.concatenate(x)] for x in zip(*_views(texts, source, lang), strict=True)] or [[], []]
        return pa.StructArray.from_arrays([pa.array(x, pa.binary()) for x in found], ["content", "metadata"])

    # The bounds keep the drawn ids few enough to send to every worker, so no text is shuffled.
    whole = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), _mark(source_col).alias("source"), _mark(lang_col).alias("lang"))
    sample = whole.join(F.broadcast(drawn), "id").select("id", "quality", describe("text", "source", "lang").alias("x"))
    rows = sample.select("id", "x.content", "x.metadata", "quality").toPandas()
    if not len(rows):
        return QualityModel()
    rows = rows.sort_values("id", kind="stable")
    content, metadata = (np.frombuffer(b"".join(rows.pop(c)), kind).reshape(len(rows), -1) for c, kind in (("content", np.float32), ("metadata", np.uint8)))
    return co_train(content, metadata, rows["quality"].to_numpy(np.int64))


def quality(model: QualityModel, text: Column | str, source: Column | str, lang: Column | str) -> Column:
    """Judge each whole document: a struct of ``score`` (chance that it is good) and ``accepted``.

    A null or blank text has no content to judge and is rejected, unless nothing was learned. A null source
    or language is one of its own.
    """

    @F.arrow_udf("score double, accepted boolean")
    def judge(texts: pa.Array, source: pa.Array, lang: pa.Array) -> pa.Array:
        found = [np.zeros(0)]
        for content, metadata in _views(texts, source, lang):
            scores = model.scores(content, metadata)
            found.append(np.where(content[:, -1] > 0, scores, 0.0) if model.combined else scores)
        scores = np.concatenate(found)
        return pa.StructArray.from_arrays([pa.array(scores), pa.array((scores >= model.cut) & (scores > 0))], ["score", "accepted"])

    return judge(text, _mark(source), _mark(lang))
