"""Archives written and read back, with magics inside payloads and at block edges."""

import hashlib

import pytest

from catqual.llm import warc
from catqual.llm.frames import read_table
from conftest import data_dir


def plain(rows, least=100):
    """(page_id, bytes, digest, type, original) of every page."""
    first = {}
    for page, html in rows:
        raw = (html or "").encode()
        if len(raw) >= least and page is not None:
            first[raw] = min(page, first.get(raw, page))
    for page, html in rows:
        raw = (html or "").encode()
        original = first.get(raw, page)
        again = page is not None and original != page
        yield (page, len(raw), hashlib.sha256(raw).hexdigest(), "revisit" if again else "response", original if again else None)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_query_equals_plain_records(spark, folder):
    rows = read_table(spark, data_dir(folder), "pages").select("page_id", "html").collect()
    got = warc.page_records(spark, data_dir(folder)).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, plain(rows)))


@pytest.fixture()
def small_blocks(spark):
    """Read files in blocks of a few hundred bytes."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = [spark.conf.get(n) for n in names]
    for n in names:
        spark.conf.set(n, "300")
    yield
    for n, value in zip(names, before):
        spark.conf.set(n, value)


def test_payloads_with_records_inside(spark, tmp_path, small_blocks):
    """Payloads that hold magics and whole records; none of those may come back as a record."""
    inner = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    pages = [(i, f"http://x/{i} y\r\n", "é" * (i * 37 % 400) + inner * (i % 4) + "WARC/1." * (i % 3)) for i in range(40)]
    pages += [(50, None, None), (51, None, ""), (52, "u", "WARC/1."), (53, "u", "\r\n\r\n"), (54, "u", "z" * 100),
              (55, "u", "z" * 100), (56, "u", "z" * 99), (57, "u", "z" * 99), (None, "u", "z" * 100)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(2)
    path = str(tmp_path / "archives")
    warc.write_archives(table, path)
    got = warc.read_archives(spark, path).collect()
    texts = {f"<urn:page:{i if i is not None else ''}>": (h or "").encode() for i, _, h in pages}
    assert sorted(r.record_id for r in got) == sorted(texts)
    assert all(r.payload == (b"" if r.type == "revisit" else texts[r.record_id]) for r in got)
    assert [(r.record_id, r.refers_to) for r in got if r.type == "revisit"] == [("<urn:page:55>", "<urn:page:54>")]


@pytest.mark.parametrize("inner", ["", "WARC/1."])
def test_blocks_that_change_between_reads(spark, tmp_path, small_blocks, monkeypatch, inner):
    """No record is lost when files are cut into other blocks at every read and at the end."""
    pages = [(i, f"http://x/{i}", f"{i} " * (i % 90) + inner) for i in range(200)]
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), path)
    sizes, chunks = iter(range(700, 5000, 450)), warc._chunks

    def other_blocks():
        size = str(next(sizes))
        for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"):
            spark.conf.set(name, size)

    def read(*args, **options):
        other_blocks()
        return chunks(*args, **options)

    monkeypatch.setattr(warc, "_chunks", read)
    records = warc.read_archives(spark, path)
    other_blocks()
    got = {r.record_id: r.payload.decode() for r in records.collect()}
    assert got == {f"<urn:page:{i}>": html for i, _, html in pages}


def test_no_pages(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0
