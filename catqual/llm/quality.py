"""Quality classifier: attention over the passages of a document.

Only whole documents are labelled, though often just a part of one is junk. Every passage
is encoded, gated attention learns from the document labels which passages matter, and
the weighted mean of the passages is scored (multiple-instance learning).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catqual.llm.frames import packed, portions, read_table

PASSAGE = 512
THRESHOLD = 0.3
_BINS = 2048

# The kind of each byte; second bytes of accented capitals have a kind of their own.
_GROUPS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\t\r", ".", ",",
           "!?", "|", "%#$&*@^~", "\"'()[]{}`", "<>/\\=_+-", ";:"]
_KIND = np.full(256, 13, np.int64)
for _kind, _characters in enumerate(_GROUPS):
    _KIND[list(_characters.encode())] = _kind
_KIND[0x80:0xA0], _KIND[0xA0:0xC0], _KIND[0xC0:] = 15, 0, 14


def encode(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of ``PASSAGE`` bytes, and each text's first passage.

    They are language-neutral: how often kinds of characters follow each other, how much
    of the passage repeats itself, and its length. An empty text has one passage of zeros.
    """
    size = np.diff(at)
    number = np.maximum(1, -(-size // PASSAGE))
    first = np.cumsum(number) - number
    total = int(number.sum())
    where = np.repeat(first, size) + (np.arange(len(data)) - np.repeat(at[:-1], size)) // PASSAGE
    kind = _KIND[data]
    pairs = np.bincount(where[1:] * 256 + kind[:-1] * 16 + kind[1:], minlength=total * 256)
    pairs = pairs.reshape(total, 256).astype(np.float32)
    length = np.bincount(where, minlength=total).astype(np.float32)
    wide = data.astype(np.uint32)
    grams = (wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24) * np.uint32(2654435761) >> 21 \
        if len(data) > 3 else np.empty(0, np.uint32)
    seen = np.zeros(total * _BINS, bool)
    seen[where[:len(grams)] * _BINS + grams] = True
    fresh = seen.reshape(total, _BINS).sum(1) / np.maximum(length, 1)
    scale = np.maximum(length, 1)[:, None]
    return np.column_stack((np.sqrt(pairs / scale), fresh, fresh ** 2, length / PASSAGE)).astype(np.float32), first


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(model: dict, x: np.ndarray, first: np.ndarray) -> dict:
    """Score the documents whose passages begin at ``first``."""
    doc = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(x))))
    code = np.tanh(x @ model["encode"] + model["encode0"])
    value, gate = np.tanh(code @ model["value"]), _sigmoid(code @ model["gate"])
    weight = (value * gate) @ model["attend"]
    weight = np.exp(weight - np.maximum.reduceat(weight, first)[doc])
    weight /= np.add.reduceat(weight, first)[doc]
    mean = np.add.reduceat(weight[:, None] * code, first)
    return {"doc": doc, "code": code, "value": value, "gate": gate, "weight": weight, "mean": mean,
            "score": _sigmoid(mean @ model["score"] + model["score0"])}


def _gradients(model: dict, x: np.ndarray, first: np.ndarray, y: np.ndarray, share: np.ndarray) -> dict:
    """Gradients of the weighted cross-entropy."""
    f = _forward(model, x, first)
    error = (f["score"] - y) * share / share.sum()
    to_code = np.outer(error, model["score"])[f["doc"]]
    to_weight = (f["code"] * to_code).sum(1)
    to_weight = f["weight"] * (to_weight - np.add.reduceat(f["weight"] * to_weight, first)[f["doc"]])
    both = np.outer(to_weight, model["attend"])
    to_value, to_gate = both * f["gate"] * (1 - f["value"] ** 2), both * f["value"] * f["gate"] * (1 - f["gate"])
    to_code = f["weight"][:, None] * to_code + to_value @ model["value"].T + to_gate @ model["gate"].T
    to_code *= 1 - f["code"] ** 2
    return {"encode": x.T @ to_code, "encode0": to_code.sum(0), "value": f["code"].T @ to_value,
            "gate": f["code"].T @ to_gate, "attend": (f["value"] * f["gate"]).T @ to_weight,
            "score": f["mean"].T @ error, "score0": error.sum(keepdims=True)}


def fit(bags: list[np.ndarray], y: np.ndarray, share: np.ndarray, width: int = 24, attention: int = 12,
        steps: int = 600, batch: int = 128, seed: int = 7) -> dict:
    """Learn the model from documents given as their passages' features, labels of 0 or 1 and
    weights, by ``steps`` Adam updates over shuffled batches."""
    random = np.random.default_rng(seed)
    shapes = {"encode": (bags[0].shape[1], width), "encode0": width, "value": (width, attention),
              "gate": (width, attention), "attend": attention, "score": width, "score0": 1}
    model = {k: (random.normal(0, 0.3, s) * (not k.endswith("0"))).astype(np.float32) for k, s in shapes.items()}
    mean, square, order = {k: 0 for k in model}, {k: 0 for k in model}, []
    for step in range(1, steps + 1):
        if len(order) == 0:
            order = random.permutation(len(bags))
        rows, order = order[:batch], order[batch:]
        sizes = np.array([len(bags[r]) for r in rows])
        change = _gradients(model, np.concatenate([bags[r] for r in rows]), np.cumsum(sizes) - sizes,
                            y[rows], share[rows])
        for k, g in change.items():
            mean[k], square[k] = 0.9 * mean[k] + 0.1 * g, 0.99 * square[k] + 0.01 * g * g
            model[k] -= (0.01 * (mean[k] / (1 - 0.9 ** step))
                         / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-7)).astype(np.float32)
    return model


def learn(docs: DataFrame, labels: DataFrame, label: str = "quality", max_labelled: int = 6000) -> dict | float:
    """Fit the classifier on at most ``max_labelled`` labelled documents, half of each label
    where there are enough. They are chosen by a hash of their id and weighted so that the
    labels count as often as among all labelled rows. Rows without a label are skipped.

    With only one label, or none, the result is that constant score (0.5 for none).
    """
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("y"))
    counts = dict(known.groupBy("y").count().collect())
    if len(counts) < 2:
        return float(next(iter(counts), 0.5))
    chosen = [known.where(F.col("y") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled // 2)
              for y in (0, 1)]

    def features(batches):
        for batch in batches:
            for part in portions([batch], "text"):
                x, first = encode(*packed(part.column("text")))
                bags = [b.tobytes() for b in np.split(x, first[1:])]
                yield pa.RecordBatch.from_arrays([part.column("y"), pa.array(bags, pa.binary())], ["y", "x"])

    # The chosen labels are few by the bound above.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("y", "text") \
        .mapInArrow(features, "y int, x binary").collect()
    y = np.array([r.y for r in rows], np.float32)
    if len(set(y.tolist())) < 2:
        return float(y[0]) if len(y) else 0.5
    width = encode(np.empty(0, np.uint8), np.zeros(2, np.int64))[0].shape[1]
    share = np.array([counts[k] / max(1, (y == k).sum()) for k in (0, 1)], np.float32)
    return fit([np.frombuffer(r.x, np.float32).reshape(-1, width) for r in rows], y, share[y.astype(int)])


def scored(docs: DataFrame, model: dict | float) -> DataFrame:
    """(id, score) of every row's whole text; nulls and empty texts are scored as empty."""
    def score(batches):
        for batch in portions(batches, "text"):
            if isinstance(model, float):
                values = np.full(batch.num_rows, model)
            else:
                values = _forward(model, *encode(*packed(batch.column("text"))))["score"].astype(float)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(values)], ["id", "score"])
    rows = docs.select(F.col("doc_id").alias("id"), "text")
    return rows.mapInArrow(score, f"id {rows.schema['id'].dataType.simpleString()}, score double")


def held_out(doc_id):
    """The fifth of the documents that never serves to learn."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: whether it was kept from learning, its quality score and the verdict."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = learn(docs, labels.where(~held_out(F.col("doc_id"))))
    return scored(docs, model).select(
        F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
