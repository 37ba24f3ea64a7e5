"""Quality classifier by attention over passages.

A document is a bag of passages, of which only the document has a label. Each passage is
encoded; gated attention learns which passages tell the label; the weighted sum of the
codes gives the document's score. Training is on a bounded sample, scoring on every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.shared import fold, only_ids, slices, stored
from tidemark.llm.words import mix, text_bytes, word_hashes, word_starts

PASSAGE_WORDS = 64
SLICE = 1 << 20

#: Kinds of bytes that are counted: each ASCII punctuation mark, digits, capitals, small letters, blanks, line ends, the rest.
_MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_KIND = np.full(256, len(_MARKS) + 5, np.int64)
_KIND[list(_MARKS.encode())] = np.arange(len(_MARKS))
for _offset, _bytes in enumerate([b"0123456789", bytes(range(65, 91)), bytes(range(97, 123)), b" \t", b"\n\r\x0b\x0c"]):
    _KIND[list(_bytes)] = len(_MARKS) + _offset
KINDS = len(_MARKS) + 6
FEATURES = KINDS + 4


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A row of features per passage, and where each text's passages start (one more at the end).

    A text without words has one passage, whose features are 0.
    """
    data, offsets = text_bytes(texts)
    starts = word_starts(data, offsets)
    hashes, words = word_hashes(texts)
    counts = np.diff(words)
    passages = np.maximum(-(-counts // PASSAGE_WORDS), 1)
    bounds = np.concatenate([[0], np.cumsum(passages)])
    out = np.zeros((int(bounds[-1]), FEATURES), np.float32)
    if not len(starts):
        return out, bounds
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(starts)) - words[text]
    passage = bounds[text] + place // PASSAGE_WORDS
    size = np.bincount(passage, minlength=len(out)).astype(np.float32)
    ends = np.minimum(np.append(starts[1:], len(data)), offsets[text + 1])
    spans = ends - starts
    first = starts[0]
    owner = np.zeros(len(data) - first, np.int64)
    owner[starts - first] = np.diff(passage, prepend=0)
    owner = np.cumsum(owner)
    kinds = np.bincount(owner * KINDS + _KIND[data[first:]], minlength=len(out) * KINDS).reshape(-1, KINDS)
    written = np.bincount(passage, spans, len(out))
    total = np.maximum(written, 1)
    out[:, :KINDS] = np.log1p(50 * kinds / total[:, None])
    again = np.concatenate([[False], (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])])
    own = np.unique(mix(hashes + passage.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
    some = np.maximum(size, 1)
    out[:, KINDS] = np.bincount(passage, again, len(out)) / some * 3
    out[:, KINDS + 1] = np.bincount(passage[own], minlength=len(out)) / some * 3
    out[:, KINDS + 2] = np.log1p(written / some)
    out[:, KINDS + 3] = size / PASSAGE_WORDS
    return out, bounds


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Weights of the encoder, the gated attention and the output."""

    weights: dict[str, np.ndarray]
    centre: np.ndarray
    spread: np.ndarray

    def forward(self, features: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        x = (features - self.centre) / self.spread
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        h = np.tanh(x @ w["encode"] + w["shift"])
        t, s = np.tanh(h @ w["signal"]), _sigmoid(h @ w["gate"])
        e = (t * s) @ w["attend"]
        a = np.exp(e - np.maximum.reduceat(e, bounds[:-1])[owner])
        a /= np.add.reduceat(a, bounds[:-1])[owner]
        z = np.add.reduceat(a[:, None] * h, bounds[:-1], axis=0)
        return {"x": x, "owner": owner, "h": h, "t": t, "s": s, "a": a, "z": z, "p": _sigmoid(z @ w["judge"] + w["bias"])}

    def score(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """From 0 to 1 per text: how likely its label is 1."""
        return self.forward(features, bounds)["p"]

    def gradients(self, features: np.ndarray, bounds: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy by each weight."""
        w, f = self.weights, self.forward(features, bounds)
        miss = (f["p"] - labels) / len(labels)
        dz = miss[:, None] * w["judge"]
        da = (dz[f["owner"]] * f["h"]).sum(axis=1)
        mean = np.add.reduceat(f["a"] * da, bounds[:-1])
        de = f["a"] * (da - mean[f["owner"]])
        gated = de[:, None] * w["attend"]
        dt, ds = gated * f["s"] * (1 - f["t"] ** 2), gated * f["t"] * f["s"] * (1 - f["s"])
        dh = (f["a"][:, None] * dz[f["owner"]] + dt @ w["signal"].T + ds @ w["gate"].T) * (1 - f["h"] ** 2)
        return {
            "encode": f["x"].T @ dh, "shift": dh.sum(axis=0), "signal": f["h"].T @ dt, "gate": f["h"].T @ ds,
            "attend": (f["t"] * f["s"]).T @ de, "judge": f["z"].T @ miss, "bias": miss.sum(keepdims=True),
        }


def fit(bags: list[np.ndarray], labels: np.ndarray, codes: int = 24, gates: int = 12, passes: int = 25, batch: int = 256, rate: float = 0.01, seed: int = 3) -> AttentionModel:
    """Train on documents given as matrices of passage features, with Adam.

    Without any document, every score is 0.5.
    """
    draw = np.random.default_rng(seed)
    shapes = {"encode": (FEATURES, codes), "shift": (codes,), "signal": (codes, gates), "gate": (codes, gates), "attend": (gates,), "judge": (codes,), "bias": (1,)}
    weights = {k: draw.normal(0, shape[0] ** -0.5, shape) if len(shape) == 2 or k == "attend" else np.zeros(shape) for k, shape in shapes.items()}
    everything = np.concatenate(bags) if bags else np.zeros((1, FEATURES))
    model = AttentionModel(weights, everything.mean(axis=0), everything.std(axis=0) + 0.05)
    first, second, step = {k: np.zeros(s) for k, s in shapes.items()}, {k: np.zeros(s) for k, s in shapes.items()}, 0
    for _ in range(passes if bags else 0):
        order = draw.permutation(len(bags))
        for at in range(0, len(order), batch):
            part = order[at : at + batch]
            bounds = np.cumsum([0, *(len(bags[i]) for i in part)])
            step += 1
            for k, g in model.gradients(np.concatenate([bags[i] for i in part]), bounds, labels[part]).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                weights[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return model


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text", SLICE):
            features, bounds = passage_features(batch.column("text"))
            bags = [features[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bags, pa.binary())], ["doc_id", "bag"])


def train(docs: DataFrame, labels: DataFrame, most: int = 8000) -> AttentionModel:
    """Learn ``labels.quality`` (0 or 1) of ``docs``, from a sample of at most ``most`` documents.

    The sample is drawn by a hash of ``doc_id``. Null labels aren't used; of several for
    one document the largest counts.
    """
    usable = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    drawn = stored(usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most), "labels")
    texts = only_ids(docs.select("doc_id", "text"), drawn.select("doc_id"), "doc_id")
    rows = texts.mapInArrow(_describe, "doc_id long, bag binary").join(drawn, "doc_id").orderBy("doc_id").collect()
    bags = [np.frombuffer(r.bag, np.float32).reshape(-1, FEATURES) for r in rows]
    return fit(bags, np.array([r.quality for r in rows], float))


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row, from its whole text and nothing else.

    Null and empty texts count as one passage without words. Repeated rows get equal scores.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", SLICE):
                scores = model.score(*passage_features(batch.column("text")))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return columns.mapInArrow(run, "doc_id long, score double")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, learnt from labels outside fold 0 of 5; 1 is predicted from a score of 0.3."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    model = train(docs, labels.where(fold("doc_id", 5) != 0))
    return score_quality(docs, model).select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
