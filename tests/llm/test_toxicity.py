"""Toxicity on documents kept from learning, the encoding of words, and odd texts."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from catqual.llm import toxicity
from catqual.llm.frames import packed, read_table
from conftest import data_dir
from corpus_rows import documents

ODD = [None, "", " ", "12 34 !!", "é", "word " * 50_000, "a", "🙂🙂", "漢字" * 500, "x" * 10_000]


def test_held_out_documents(spark):
    path = data_dir("sf0.1")
    got = toxicity.document_toxicity(spark, path)
    assert got.count() == read_table(spark, path, "documents").count()
    rows = got.where("held_out").join(read_table(spark, path, "labels").select("doc_id", F.col("toxic").alias("y")), "doc_id").collect()
    caught, wrong = ([r.predicted for r in rows if r.y == y] for y in (1, 0))
    print("caught", np.mean(caught), "clean called toxic", np.mean(wrong))
    assert np.mean(caught) > 0.8 and np.mean(wrong) < 0.02
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) and r.toxic == (r.score >= r.limit) for r in rows)


def test_words_and_their_places():
    texts = ["The cat, the CAT", "", "one", "nu10 d'or", "abc" * 30 + " end"]
    words, first, parts, begin = toxicity.encode(*packed(pa.array([t.lower() for t in texts])))
    split = [[w[i:i + 32] for w in re.findall(r"[a-z0-9']+", t.lower()) for i in range(0, len(w), 32)] for t in texts]
    split = [s + [""] * (3 - len(s)) for s in split]
    assert np.diff(np.append(first, len(words))).tolist() == [len(s) for s in split]
    number = dict(zip(sum(split, []), words.tolist()))
    assert [number[w] for s in split for w in s] == words.tolist() and number[""] == 0
    assert len(set(number.values())) == len(number) == len(begin)
    held = {w: parts[begin[n]:np.append(begin, len(parts))[n + 1]] for w, n in number.items()}
    assert all(len(held[w]) == max(1, len(w) - 1) + 1 for w in number if w)


def small_model(texts, y):
    return toxicity.fit(pa.array(texts), np.array(y), np.ones(len(y), np.float32), steps=20)


def test_long_texts_in_pieces():
    """A text read in pieces scores as it does in one go, wherever the telling words stand."""
    random = np.random.default_rng(1)
    model = small_model(["good day to you all", "bad bad night", "fine", "so bad"] * 5, [0, 1, 0, 1] * 5)
    for _ in range(20):
        text = pa.array([" ".join(random.choice(["good", "day", "to", "bad", "night", "é" * 20], 400))])
        assert toxicity._logits(model, text, 1000) == pytest.approx(toxicity._logits(model, text), rel=1e-5)


def test_gradients_match_differences():
    texts = pa.array(["aa bb cc dd", "bb", "dd ee aa aa bb"])
    y, share = np.array([0, 1, 1]), np.array([1., 2., 1.])
    words, first, parts, begin = toxicity.encode(*packed(texts))
    model = {k: v if k == "middle" else v.astype(float) for k, v in small_model(["aa bb", "cc dd ee"], [0, 1]).items()}
    seen = np.ones((len(begin), 1))
    change, (at, rise) = toxicity._gradients(model, words, first, parts, begin, y, share, seen)
    table = np.zeros_like(model["table"])
    table[at] = rise

    def loss():
        p = toxicity._sigmoid(toxicity._decide(model, toxicity._pooled(model, *packed(texts))))
        return -(share * (y * np.log(p) + (1 - y) * np.log(1 - p))).sum() / share.sum()

    for name, gradient in (change | {"table": table}).items():
        places = [(a, 0) for a in at[at < 2 << 16]] if name == "table" else np.ndindex(model[name].shape)
        for place in places:
            here = model[name][place]
            model[name][place] = here + 1e-6
            up = loss()
            model[name][place] = here - 1e-6
            down, model[name][place] = loss(), here
            assert gradient[place] == pytest.approx((up - down) / 2e-6, abs=2e-5), (name, place)


def test_thresholds():
    y, ones = np.array([0, 0, 1, 1]), np.ones(4)
    assert toxicity.threshold(np.array([1., 2., 6., 7.]), y, ones) == 4
    # Calling the clean text at 6 toxic costs least, as it weighs least.
    assert toxicity.threshold(np.array([1., 6., 2., 7.]), y, np.array([9., 1., 9., 9.])) == 1.5
    assert toxicity.threshold(np.array([3., 3., 3., 3.]), y, ones) == 3


def test_limits_by_language(spark):
    """A language with enough documents gets a threshold of its own; columns may clash with ours."""
    rows = [(i, ("vile " if i % 2 else "nice ") + f"word{i} text", "xx" if i < 200 else "yy") for i in range(210)]
    docs = spark.createDataFrame([(*r, "y", 1) for r in rows], "doc_id long, text string, lang string, y string, id int")
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(210)], "doc_id long, toxic int, text int")
    model = toxicity.learn(docs, labels)
    assert set(model["limits"]) == {"xx"}
    got = {r.id: r for r in toxicity.scored(docs, model).collect()}
    assert np.mean([(got[i].score >= 0.5) == i % 2 for i in got]) > 0.95
    assert got[209].limit == 0.5 and got[0].limit == pytest.approx(model["limits"]["xx"])


def test_odd_texts_and_labels(spark):
    docs = documents(spark, ODD + ["good text"] * 20 + [(3, "again")])
    labels = spark.createDataFrame([(i, None if i == 3 else i % 2) for i in range(20)] * 2, "doc_id long, toxic int")
    for known in (labels, labels.where("toxic = 1"), labels.where("false")):
        scores = [r.score for r in toxicity.scored(docs, toxicity.learn(docs, known)).collect()]
        assert len(scores) == len(ODD) + 21 and all(0 <= s <= 1 for s in scores)
    assert toxicity.scored(documents(spark, []), 0.5).count() == 0


def test_every_labelled_text_teaches(spark, monkeypatch):
    """Long texts serve to learn as short ones do, and so do those that only one of several tasks reads."""
    monkeypatch.setattr(toxicity, "_VISITS", 600)
    monkeypatch.setattr(toxicity, "_SHARE", 15)
    docs = documents(spark, [("vile " if i % 2 else "nice ") + f"word{i} " * 5000 for i in range(60)]).repartition(4)
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, toxic int")
    scores = {r.id: r.score for r in toxicity.scored(docs, toxicity.learn(docs, labels)).collect()}
    assert np.mean([(scores[i] >= 0.5) == i % 2 for i in scores]) > 0.9


def test_mean_of_what_tasks_changed():
    """A number counts only for the tasks that changed it, by how many texts they read."""
    changes = [np.array(c, np.float32).tobytes() for c in ([1, 2, 0], [5, 0, 0])]
    mean = toxicity._mean(pa.table({"slice": [0, 0], "task": [1, 0], "texts": [3, 1], "change": pa.array(changes, pa.binary())}))
    assert np.frombuffer(mean["change"][0].as_py(), np.float32).tolist() == [2, 2, 0]


def test_piece_that_tells(spark):
    model = small_model(["good day to you all", "bad bad night", "fine", "so bad"] * 5, [0, 1, 0, 1] * 5)
    text = pa.array(["good day " * 300 + "bad bad night " + "good day " * 300])
    piece = toxicity._telling(model, text, 1000)
    assert "bad night" in piece[0].as_py() and len(piece[0].as_py()) <= 1000
    assert toxicity._telling(model, text).equals(text)
