"""Toxicity: a convolutional text classifier, trained on all labelled texts at once.

A word is embedded by the hashes of its four-letter parts and of itself, so unseen forms of
a known word look like it. Filters over one, two and three words in a row slide over the
whole text, and the strongest answer of each decides, wherever in the text it stands.

Each task improves the model on its share of the labelled texts, and what the tasks changed
is averaged. After a few such rounds the texts kept from the fit set the thresholds.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catqual.llm.frames import packed, portions, read_table, stored

THRESHOLD = 0.5
WIDTHS = (1, 2, 3)
_FILTERS, _SIZE, _BITS = 12, 12, 16
_LETTERS = 32
_PORTION = 2 << 20
_BATCH = 48
# Texts read in all while learning, at least; fewer labelled texts are read more often.
_VISITS = 28_800
# Labelled texts for each task that learns, and how many such tasks there are at most.
_SHARE, _TASKS = 16_000, 48
_SLICES = 16

_WORD = np.zeros(256, bool)
_WORD[list(b"abcdefghijklmnopqrstuvwxyz0123456789'")] = True
_WORD[0x80:] = True
_random = np.random.default_rng(19)
_BYTE, _PLACE = (_random.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1) for n in (256, _LETTERS))
_GRAM = np.array([2654435761, 2246822519, 3266489917, 668265263], np.uint32)


def _within(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... for each size in turn."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def encode(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of lower-case texts that lie end to end in ``data``, the first byte of each in ``at``.

    Returns the word numbers of all texts in a row, where each text starts, and the hashed parts
    of each numbered word with where they start. Word 0 is blank: texts of fewer than
    three words are filled up with it. Words of more than 32 bytes count as several.
    """
    inside = _WORD[data]
    starts, stops = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edge = at[(at > 0) & (at < len(data))]
    starts[edge], stops[edge - 1] = inside[edge], inside[edge - 1]
    start, size = np.flatnonzero(starts), np.flatnonzero(stops) + 1
    size -= start
    pieces = -(-size // _LETTERS)
    if pieces.max(initial=1) > 1:
        ahead = _within(pieces) * _LETTERS
        start, size = np.repeat(start, pieces) + ahead, np.minimum(np.repeat(size, pieces) - ahead, _LETTERS)
    letters, first = data[inside], np.cumsum(size) - size
    whole = np.add.reduceat(_BYTE[letters] * _PLACE[_within(size)], first) if len(first) else np.empty(0, np.uint64)
    whole, example, word = np.unique(whole, return_index=True, return_inverse=True)

    # Each distinct word stands between a zero and two zeros, so its ends have parts of their own.
    long = size[example]
    room = np.cumsum(long + 3) - (long + 3)
    spelt, along = np.zeros(int((long + 3).sum()) + 3, np.uint32), _within(long)
    spelt[np.repeat(room + 1, long) + along] = letters[np.repeat(first[example], long) + along]
    count = np.maximum(long - 1, 1)
    gram = np.repeat(room, count) + _within(count)
    gram = sum(spelt[gram + k] * _GRAM[k] for k in range(4)) if len(gram) else gram
    parts = np.zeros(int(count.sum() + len(count)) + 1, np.int64)
    parts[0] = 2 << _BITS
    begin = np.concatenate(([0], np.cumsum(count + 1) - count)).astype(np.int64)
    parts[begin[1:]] = (whole >> np.uint64(64 - _BITS)).astype(np.int64) + (1 << _BITS)
    parts[np.repeat(begin[1:] + 1, count) + _within(count)] = (np.asarray(gram, np.uint32) >> np.uint32(32 - _BITS)).astype(np.int64)

    text = np.searchsorted(at, start, side="right") - 1
    number = np.bincount(text, minlength=len(at) - 1)
    blank = np.maximum(WIDTHS[-1] - number, 0)
    words = np.insert(word + 1, np.repeat(np.cumsum(number), blank), 0)
    number = number + blank
    return words, np.cumsum(number) - number, parts, begin


def _embedded(model: dict, parts: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    scale = 1 / np.sqrt(np.diff(np.append(begin, len(parts)))).astype(np.float32)[:, None]
    return np.add.reduceat(model["table"][parts], begin) * scale, scale


def _answers(model: dict, width: int, embedded: np.ndarray, words: np.ndarray) -> np.ndarray:
    """What the filters of one width answer at every place. Each distinct word is multiplied once."""
    number = len(words) - width + 1
    filters = model[f"filters{width}"]
    out = (embedded @ filters[0])[words[:number]]
    for k in range(1, width):
        out += (embedded @ filters[k])[words[k:k + number]]
    return out


def _pooled(model: dict, data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The strongest answer of every filter in every text."""
    words, first, parts, begin = encode(data, at)
    embedded, _ = _embedded(model, parts, begin)
    last = np.append(first[1:], len(words))
    out = []
    for width in WIDTHS:
        answers = _answers(model, width, embedded, words)
        ranges = np.column_stack((first, last - width + 1)).ravel()[:-1]
        out.append(np.maximum.reduceat(answers, ranges)[::2])
    return np.concatenate(out, 1)


def _cut(text: np.ndarray, limit: int):
    """A long text in pieces that overlap by some words, so that no row of words is lost."""
    reach = min(4096, limit // 4)
    start = 0
    while len(text) - start > limit:
        stop = start + limit
        gaps = np.flatnonzero(~_WORD[text[stop - reach:stop]])
        if len(gaps) > WIDTHS[-1]:
            yield text[start:stop - reach + gaps[-1]]
            start = stop - reach + gaps[0]
        else:
            yield text[start:stop]
            start = stop - reach
    yield text[start:]


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _decide(model: dict, pooled: np.ndarray) -> np.ndarray:
    return np.maximum(pooled + model["bias"], 0) @ model["weigh"] + model["weigh0"]


def _logits(model: dict, texts: pa.Array, limit: int = _PORTION) -> np.ndarray:
    """How toxic each text is, as any number. A text beyond ``limit`` bytes is read piece by piece."""
    data, at = packed(pc.utf8_lower(texts))
    if len(data) > limit and len(texts) == 1:
        pooled = np.max([_pooled(model, p, np.array([0, len(p)])) for p in _cut(data, limit)], axis=0)
    else:
        pooled = _pooled(model, data, at)
    return _decide(model, pooled).astype(float)


def scores(model: dict, texts: pa.Array) -> np.ndarray:
    """The score of each text, from 0 to 1."""
    return _sigmoid(_logits(model, texts) - model["middle"])


def untrained(random: np.random.Generator) -> tuple[dict, dict]:
    """A model to begin with, and the sums of squared gradients that slow its updates."""
    draw = lambda *shape, by: random.normal(0, by, shape).astype(np.float32)
    model = {"table": draw((2 << _BITS) + 1, _SIZE, by=0.3), "bias": np.zeros(len(WIDTHS) * _FILTERS, np.float32),
             "weigh": draw(len(WIDTHS) * _FILTERS, by=0.3), "weigh0": np.zeros(1, np.float32), "middle": 0.0}
    model |= {f"filters{w}": draw(w, _SIZE, _FILTERS, by=0.3) for w in WIDTHS}
    model["table"][-1] = 0
    return model, {k: np.full_like(v, 1e-3) for k, v in model.items() if k != "middle"}


def fit(texts: pa.Array, y: np.ndarray, share: np.ndarray, steps: int = 600, batch: int = _BATCH, rate: float = 0.3,
        blank: float = 0.3, seed: int = 7, begun: tuple[dict, dict] | None = None) -> dict:
    """Learn from texts, labels of 0 or 1 and weights, by ``steps`` Adagrad updates over shuffled batches.
    What ``untrained`` returned, given as ``begun``, is improved in place.

    In every batch some distinct words are blanked out, so that no text is known by one word."""
    random = np.random.default_rng(seed)
    model, squares = begun or untrained(random)
    words, first, parts, begin = encode(*packed(pc.utf8_lower(texts)))
    last, ends = np.append(first[1:], len(words)), np.append(begin[1:], len(parts))
    order = []
    for _ in range(steps):
        if len(order) == 0:
            order = random.permutation(len(first))
        rows, order = order[:batch], order[batch:]
        number = last[rows] - first[rows]
        used, local = np.unique(words[np.repeat(first[rows], number) + _within(number)], return_inverse=True)
        count = ends[used] - begin[used]
        some = parts[np.repeat(begin[used], count) + _within(count)]
        seen = (random.random((len(used), 1)) >= blank).astype(np.float32)
        change, (at, rise) = _gradients(model, local, np.cumsum(number) - number, some, np.cumsum(count) - count,
                                        y[rows], share[rows], seen)
        for k, g in change.items():
            squares[k] += g * g
            model[k] -= rate * g / np.sqrt(squares[k])
        squares["table"][at] += rise * rise
        model["table"][at] -= rate * rise / np.sqrt(squares["table"][at])
    return model


def _gradients(model: dict, words, first, parts, begin, y, share, seen) -> tuple[dict, tuple[np.ndarray, np.ndarray]]:
    """Gradients of the weighted cross-entropy; those of the embeddings only for the parts that matter."""
    embedded, scale = _embedded(model, parts, begin)
    embedded, scale = embedded * seen, scale * seen
    last = np.append(first[1:], len(words))
    pooled, best = [], []
    for width in WIDTHS:
        answers = _answers(model, width, embedded, words)
        place = np.stack([a + answers[a:b - width + 1].argmax(0) for a, b in zip(first.tolist(), last.tolist())])
        best.append(place)
        pooled.append(np.take_along_axis(answers, place, 0))
    pooled = np.concatenate(pooled, 1)
    error = ((_sigmoid(_decide(model, pooled)) - y) * share / share.sum()).astype(np.float32)
    active = np.maximum(pooled + model["bias"], 0)
    back = np.outer(error, model["weigh"]) * (active > 0)
    change = {"bias": back.sum(0), "weigh": active.T @ error, "weigh0": error.sum(keepdims=True)}
    to_word = np.zeros_like(embedded)
    for n, width in enumerate(WIDTHS):
        flow = back[:, n * _FILTERS:(n + 1) * _FILTERS]
        filters = model[f"filters{width}"]
        change[f"filters{width}"] = np.empty_like(filters)
        for k in range(width):
            word = words[best[n] + k]
            change[f"filters{width}"][k] = np.einsum("df,dfe->ef", flow, embedded[word])
            np.add.at(to_word, word.ravel(), (flow[:, :, None] * filters[k].T).reshape(-1, _SIZE))
    moved = np.flatnonzero(to_word.any(1))
    count = np.append(begin[1:], len(parts))[moved] - begin[moved]
    at, where = np.unique(parts[np.repeat(begin[moved], count) + _within(count)], return_inverse=True)
    rise = np.zeros((len(at), _SIZE), np.float32)
    np.add.at(rise, where, np.repeat(to_word[moved] * scale[moved], count, axis=0))
    rise[at == 2 << _BITS] = 0
    return change, (at, rise)


def threshold(score: np.ndarray, y: np.ndarray, share: np.ndarray) -> float:
    """The threshold with the least weighted error: the middle of the widest gap between scores
    that reaches it."""
    order = np.argsort(score)
    score, y, share = score[order], y[order], share[order]
    missed = np.concatenate(([0], np.cumsum(share * (y == 1))))
    wrong = missed + np.concatenate((np.cumsum((share * (y == 0))[::-1])[::-1], [0]))
    gap = np.diff(np.concatenate((score[:1], score, score[-1:])))
    gap[wrong > wrong.min() * (1 + 1e-9)] = -1
    best = int(gap.argmax())
    return float((score[max(best - 1, 0)] + score[min(best, len(score) - 1)]) / 2)


def _telling(model: dict, texts: pa.Array, limit: int = _PORTION) -> pa.Array:
    """A text beyond ``limit`` bytes is learned from by its most toxic piece, which decides its score."""
    data, _ = packed(texts)
    if len(texts) > 1 or len(data) <= limit:
        return texts
    pieces = [p.tobytes().decode(errors="ignore") for p in _cut(packed(pc.utf8_lower(texts))[0], limit)]
    return pa.array([max(pieces, key=lambda p: _logits(model, pa.array([p]))[0])])


def _changes(begun: tuple[dict, dict], passes: int, seed: int):
    """Improves the model on a task's texts; returns in slices what that changed."""
    def changes(batches):
        model, squares = ({k: np.copy(v) for k, v in part.items()} for part in begun)
        seen = 0
        for batch in portions(batches, "t", 2 * _PORTION):
            y = batch.column("y").to_numpy()
            fit(_telling(model, batch.column("t")), y, np.ones(len(y), np.float32), math.ceil(passes * len(y) / _BATCH),
                seed=seed + seen, begun=(model, squares))
            seen += len(y)
        if seen:
            change = _flat((model, squares)) - _flat(begun)
            task = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_pylist([{"slice": n, "task": task, "texts": seen, "change": some.tobytes()}
                                              for n, some in enumerate(np.array_split(change, _SLICES))],
                                             pa.schema({"slice": pa.int32(), "task": pa.int32(), "texts": pa.int64(),
                                                        "change": pa.binary()}))
    return changes


def _flat(begun: tuple[dict, dict]) -> np.ndarray:
    return np.concatenate([part[k].ravel() for part in begun for k in begun[1]])


def _mean(slices: pa.Table) -> pa.Table:
    """The mean change of each number, among the tasks whose texts changed it: few know a rare word."""
    slices = slices.sort_by("task")
    total = weight = 0
    for texts, change in zip(slices["texts"].to_pylist(), slices["change"]):
        change = np.frombuffer(change.as_buffer(), np.float32)
        total, weight = total + texts * change, weight + texts * (change != 0)
    mean = (total / np.maximum(weight, 1)).astype(np.float32)
    return pa.table({"slice": slices["slice"][:1], "change": pa.array([mean.tobytes()], pa.binary())})


def _trained(rows: DataFrame, number: int, rounds: int) -> dict:
    """The model that all of the ``number`` rows (t, y) taught."""
    begun = untrained(np.random.default_rng(7))
    rows = rows.coalesce(min(_TASKS, math.ceil(number / _SHARE)))
    for turn in range(rounds):
        passes = math.ceil(_VISITS / rounds / number)
        changed = rows.mapInArrow(_changes(begun, passes, number * turn), "slice int, task int, texts long, change binary") \
            .groupBy("slice").applyInArrow(_mean, "slice int, change binary").toArrow().sort_by("slice")
        change, at = np.frombuffer(b"".join(changed["change"].to_pylist()), np.float32), 0
        for part in begun:
            for k in begun[1]:
                part[k] += change[at:at + part[k].size].reshape(part[k].shape)
                at += part[k].size
    return begun[0]


def learn(docs: DataFrame, labels: DataFrame, label: str = "toxic", language: str = "lang", rounds: int = 3) -> dict | float:
    """Fit the classifier on the whole texts of all labelled documents.

    A fifth of them, chosen by a hash of their id, is kept from the fit and sets the thresholds: one
    for all, which becomes a score of 0.5, and one for each value of the column ``language`` that has
    at least ten documents of both labels there (``limits`` in the result). The language is no input
    of a score.

    With only one label, or none, the result is that constant score (0.5 for none).
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy(F.col("doc_id").alias("id")).agg(F.max(F.col(label).cast("int")).alias("y"))
    texts = docs.select(F.col("doc_id").alias("id"), F.col("text").alias("t"), F.col(language).cast("string").alias("lang"))
    # Of a repeated id, one row serves.
    rows = stored(texts.where(F.col("t").isNotNull()).join(known, "id").groupBy("id").agg(F.max(F.struct("y", "t", "lang")).alias("r"))
                  .select("r.*", (F.pmod(F.xxhash64("id"), F.lit(5)) == 4).alias("kept"), F.xxhash64("id").alias("place"))
                  .sortWithinPartitions("place").drop("place"), "labelled")
    counts = {(r.kept, r.y): r["count"] for r in rows.groupBy("kept", "y").count().collect()}
    found = {y for _, y in counts}
    if len(found) < 2:
        single = found or {r.y for r in known.select("y").distinct().collect()}
        return float(*single) if len(single) == 1 else 0.5
    apart = len(counts) == 4
    fitted = rows.where(~F.col("kept")) if apart else rows
    model = _trained(fitted.select("t", "y"), sum(n for (kept, _), n in counts.items() if not (apart and kept)), rounds) | {"limits": {}}
    if apart:
        # Scores are counted in steps of 1/64, so that the counts stay few however many texts there are.
        score = F.round(F.greatest(F.lit(-30), F.least(F.lit(30), "logit")) * 64) / 64
        bins = _judged(rows.where("kept").select("y", "lang", F.col("t").alias("text")), model, _logits, "y int, lang string, logit double") \
            .groupBy("lang", "y", score.alias("score")).count().toArrow()
        score, y, share = (bins[c].to_numpy() for c in ("score", "y", "count"))
        model["middle"] = threshold(score, y, share)
        spoken = np.array(bins["lang"].to_pylist(), object)
        for name in {s for s in spoken.tolist() if s is not None}:
            here = spoken == name
            if np.bincount(y[here], share[here], minlength=2).min() >= 10:
                model["limits"][name] = float(_sigmoid(threshold(score[here], y[here], share[here]) - model["middle"]))
    return model


def _judged(rows: DataFrame, model: dict | float, judge, schema: str) -> DataFrame:
    """``rows`` with what ``judge`` says of their last column, the text, in its place."""
    def judged(batches):
        for batch in portions(batches, "text", _PORTION):
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(judge(model, batch.column("text")))],
                                             [c.split()[0] for c in schema.split(", ")])
    return rows.mapInArrow(judged, schema)


def scored(docs: DataFrame, model: dict | float, language: str = "lang") -> DataFrame:
    """(id, score, limit) of every row's whole text; nulls and empty texts are scored as empty.
    ``limit`` is the score from which a text in its language counts as toxic."""
    def score(model, texts):
        return np.full(len(texts), model) if isinstance(model, float) else scores(model, texts)

    rows = docs.select(F.col("doc_id").alias("id"), F.col(language).cast("string").alias("lang"), F.col("text").alias("text"))
    found = _judged(rows, model, score, f"id {rows.schema['id'].dataType.simpleString()}, lang string, score double")
    limit = F.lit(THRESHOLD)
    for name, value in ({} if isinstance(model, float) else model["limits"]).items():
        limit = F.when(F.col("lang") == name, value).otherwise(limit)
    return found.select("id", "score", limit.alias("limit"))


def held_out(doc_id):
    """The fifth of the documents that never serves to learn."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: whether it was kept from learning, its toxicity score and the verdict at 0.5.
    ``limit`` and ``toxic`` give the verdict at the threshold of the document's language."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = learn(docs, labels.where(~held_out(F.col("doc_id"))))
    return scored(docs, model).select(
        F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "limit", (F.col("score") >= F.col("limit")).alias("toxic"))
