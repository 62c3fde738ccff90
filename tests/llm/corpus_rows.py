"""Small documents tables for tests."""


def documents(spark, rows):
    """A documents table from texts, or from (id, text) pairs."""
    rows = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
    rows = [(*r, "en", "here", None) for r in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
