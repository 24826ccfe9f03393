"""A quality classifier: a generalised additive model with pairwise interactions.

The score of a text is the logistic of a sum of lookups: one table for each
feature, and one small grid for each pair of features that matters. The tables
are learned by cyclic boosting: every round fits a shallow tree to the current
residuals of one feature (or pair) after another and adds it to that table.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.tables import settle

#: The model is fitted on about this many labelled rows, drawn evenly by a hash of doc_id.
TRAINING_ROWS = 20_000
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
DIGITS = b"0123456789"
STOPS = b".,;:!?"
WHITE = b" \t\n\x0b\x0c\r"

FEATURES = ("log_words", "word_bytes", "distinct_words", "top_word", "repeated_pairs", "repeated_lines", "symbols",
            "exclamations", "bars", "capitals", "digits", "stops", "white", "symbol_words", "line_words")


def text_features(text: str | None) -> list[float]:
    """The numbers of :data:`FEATURES` for a whole text; an empty text gives zeros."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return [0.0] * len(FEATURES)
    size, n = len(raw), len(words)
    counts = Counter(words)
    lines = [x for x in raw.split(b"\n") if x.strip()]
    share = lambda chars: 1 - len(raw.translate(None, chars)) / size
    return [
        float(np.log1p(n)), sum(map(len, words)) / n, len(counts) / n, max(counts.values()) / n,
        1 - len(set(zip(words, words[1:], strict=False))) / max(n - 1, 1) if n > 1 else 0.0,
        1 - len(set(lines)) / len(lines), share(SYMBOLS), share(b"!"), raw.count(b"|") / n, share(UPPER), share(DIGITS),
        share(STOPS), share(WHITE), sum(c for w, c in counts.items() if w[-1] in SYMBOLS) / n, float(np.log1p(n / len(lines))),
    ]


def document_features(documents: DataFrame) -> DataFrame:
    """(doc_id, features) for every row of ``documents``."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(x.as_py()) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float32()))], ["doc_id", "features"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(measure, "doc_id bigint, features array<float>")


@dataclass
class AdditiveModel:
    """Lookup tables over binned features."""

    max_bins: int = 64
    pair_bins: int = 12
    rounds: int = 150
    pair_rounds: int = 50
    n_pairs: int = 8
    rate: float = 0.15
    intercept: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    pair_edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def fit(self, x: np.ndarray, y: np.ndarray) -> AdditiveModel:
        """Learn from rows ``x`` and their 0/1 labels; without rows of both labels, every score is their share."""
        prior = (y.sum() + 1) / (len(y) + 2)
        self.intercept = float(np.log(prior / (1 - prior)))
        if len(np.unique(y)) < 2:
            return self
        cuts = lambda k: [np.unique(np.quantile(c, np.linspace(0, 1, k + 1)[1:-1])) for c in x.T]
        self.edges, self.pair_edges = cuts(self.max_bins), cuts(self.pair_bins)
        bins, coarse = self._bins(x, self.edges), self._bins(x, self.pair_edges)
        self.tables = [np.zeros(len(e) + 1) for e in self.edges]
        total = np.full(len(y), self.intercept)
        for _ in range(self.rounds):
            for b, table in zip(bins, self.tables, strict=True):
                step = self.rate * _line_tree(*_sums(b, y, total, len(table)))
                table += step
                total += step[b]
        k = self.pair_bins + 1
        cells = {(i, j): coarse[i] * k + coarse[j] for i in range(len(coarse)) for j in range(i)}
        gains = {p: _grid_tree(*(s.reshape(k, k) for s in _sums(c, y, total, k * k)))[1] for p, c in cells.items()}
        self.pairs = {p: np.zeros(k * k) for p in sorted(gains, key=gains.get, reverse=True)[: self.n_pairs]}
        for _ in range(self.pair_rounds):
            for p, table in self.pairs.items():
                step = self.rate * _grid_tree(*(s.reshape(k, k) for s in _sums(cells[p], y, total, k * k)))[0].ravel()
                table += step
                total += step[cells[p]]
        return self

    @staticmethod
    def _bins(x: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
        return [np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T, strict=True)]

    def score(self, x: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row."""
        total = np.full(len(x), self.intercept)
        if self.tables and len(x):
            for b, table in zip(self._bins(x, self.edges), self.tables, strict=True):
                total += table[b]
            coarse = self._bins(x, self.pair_edges)
            for (i, j), table in self.pairs.items():
                total += table[coarse[i] * (self.pair_bins + 1) + coarse[j]]
        return 1 / (1 + np.exp(-total))


def _sums(cells: np.ndarray, y: np.ndarray, total: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Residuals and curvature of the logistic loss, summed by bin."""
    p = 1 / (1 + np.exp(-total))
    return np.bincount(cells, y - p, size), np.bincount(cells, p * (1 - p), size)


#: Keeps a leaf with few rows near zero.
RIDGE = 5.0


def _line_tree(grad: np.ndarray, curve: np.ndarray, leaves: int = 4) -> np.ndarray:
    """Values by bin of a tree with up to ``leaves`` leaves, grown best split first."""
    g, h = np.concatenate([[0], np.cumsum(grad)]), np.concatenate([[0], np.cumsum(curve)])
    gain = lambda a, b: (g[b] - g[a]) ** 2 / (h[b] - h[a] + RIDGE)
    parts = [(0, len(grad))]
    while len(parts) < leaves:
        options = [(float((s := gain(a, np.arange(a + 1, b)) + gain(np.arange(a + 1, b), b)).max() - gain(a, b)), a, b, a + 1 + int(s.argmax()))
                   for a, b in parts if b - a > 1]
        if not options or (best := max(options))[0] <= 1e-9:
            break
        parts.remove(best[1:3])
        parts += [(best[1], best[3]), (best[3], best[2])]
    out = np.empty(len(grad))
    for a, b in parts:
        out[a:b] = (g[b] - g[a]) / (h[b] - h[a] + RIDGE)
    return out


def _grid_tree(grad: np.ndarray, curve: np.ndarray) -> tuple[np.ndarray, float]:
    """Values by cell of the best cut of a grid into four quadrants, and what it gains."""
    g, h = (np.pad(s.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for s in (grad, curve))
    quadrants = lambda s: (s[:-1, :-1], s[:-1, -1:] - s[:-1, :-1], s[-1:, :-1] - s[:-1, :-1],
                           s[-1, -1] - s[:-1, -1:] - s[-1:, :-1] + s[:-1, :-1])
    values = [a / (b + RIDGE) for a, b in zip(quadrants(g), quadrants(h), strict=True)]
    gain = sum(v * a for v, a in zip(values, quadrants(g), strict=True)) - g[-1, -1] ** 2 / (h[-1, -1] + RIDGE)
    i, j = np.unravel_index(int(gain.argmax()), gain.shape)
    out = np.empty_like(grad)
    out[:i, :j], out[:i, j:], out[i:, :j], out[i:, j:] = (v[i, j] for v in values)
    return out, float(gain[i, j])


def held_out():
    """Whether a document's label is kept from training: a fixed third, by a checksum of doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_quality(features: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit on about ``training_rows`` labelled documents outside the held-out third.

    The rows are drawn by a hash of doc_id, so the draw is the same each time.
    Labels other than 0 and 1, and labels of unknown documents, are not used.
    """
    known = labels.where("quality in (0, 1)").select(F.col("doc_id").cast("bigint").alias("doc_id"), "quality")
    rows = known.where(~held_out()).join(features, "doc_id")
    part = min(1.0, training_rows / max(1, rows.count()))
    drawn = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < round(part * 1_000_000))
    data = drawn.orderBy("doc_id").toPandas()
    x = np.array(data["features"].tolist(), dtype=np.float64).reshape(len(data), len(FEATURES))
    return AdditiveModel().fit(x, data["quality"].to_numpy(dtype=np.float64))


def score_quality(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``documents``.

    Only the text is scored; null and empty texts are scored as texts without
    words. With no usable label every score is 0.5. Other columns are ignored.
    """
    features = settle(document_features(documents), "quality-features")
    model = fit_quality(features, labels, training_rows)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().astype(np.float64).reshape(batch.num_rows, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(x))], ["doc_id", "score"])

    scored = features.mapInArrow(score, "doc_id bigint, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
