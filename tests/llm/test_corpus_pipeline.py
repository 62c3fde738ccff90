"""Each stage decides on what the stage before kept, and the last packs all of it."""

import corpus_pipeline
from catqual.llm.frames import read_table, stored
from conftest import data_dir


def test_stages(spark):
    folder = data_dir("sf0.001")
    # Columns of a user's own, under names that the stages use themselves.
    docs = read_table(spark, folder, "documents").selectExpr("*", "lang AS id", "source AS kept", "n_chars AS y", "doc_id AS label")
    columns, counts, size = docs.columns, [docs.count()], [docs.selectExpr("sum(n_chars)").first()[0]]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "stage")
        assert docs.columns == columns
        counts.append(docs.count())
        size.append(docs.selectExpr("sum(length(text))").first()[0])
    assert counts[0] > counts[1] > counts[2] == counts[3] > counts[4] > 0
    assert size[3] < size[2]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    rows = packed.select("doc_id", "sequence_id", "offset", "length").collect()
    assert len({r.doc_id for r in rows}) == counts[4]
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 2048


def test_empty_corpus(spark):
    folder = data_dir("sf0.001")
    docs = read_table(spark, folder, "documents").where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), "stage")
        assert docs.count() == 0
