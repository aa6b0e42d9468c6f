"""PDF reading: made-up PDFs built here, plain and compressed, and broken files."""

from __future__ import annotations

import datetime as dt
import uuid
import zlib

import pytest

from ragloom.plans.pdfs import refresh_documents
from ragloom.sources import pdf as pdf_src
from ragloom.sources.pdf_reader import PdfError, read_pdf


def _escape(s: str) -> bytes:
    return s.replace("\\", "\\\\").replace("(", "\\(").replace(")", "\\)").encode("latin-1")


def make_pdf(pages: list[list[str]], compress: bool = False) -> bytes:
    """A minimal text PDF with one content stream per page."""
    n_pages = len(pages)
    font = 3 + 2 * n_pages
    bodies = {1: b"<< /Type /Catalog /Pages 2 0 R >>",
              2: b"<< /Type /Pages /Kids [" + b" ".join(
                  f"{3 + 2 * i} 0 R".encode() for i in range(n_pages)) +
              f"] /Count {n_pages} >>".encode()}
    for i, lines in enumerate(pages):
        page, content = 3 + 2 * i, 4 + 2 * i
        bodies[page] = (f"<< /Type /Page /Parent 2 0 R /Contents {content} 0 R "
                        f"/Resources << /Font << /F1 {font} 0 R >> >> >>").encode()
        stream = b"BT /F1 10 Tf 12 TL 50 750 Td\n" + b"".join(
            b"(" + _escape(ln) + b") Tj T*\n" for ln in lines) + b"ET"
        extra = b""
        if compress:
            stream, extra = zlib.compress(stream), b" /Filter /FlateDecode"
        bodies[content] = (f"<< /Length {len(stream)}".encode() + extra + b" >>\nstream\n"
                           + stream + b"\nendstream")
    bodies[font] = b"<< /Type /Font /Subtype /Type1 /BaseFont /Helvetica >>"
    out, offsets = bytearray(b"%PDF-1.4\n"), {}
    for num in sorted(bodies):
        offsets[num] = len(out)
        out += f"{num} 0 obj\n".encode() + bodies[num] + b"\nendobj\n"
    xref = len(out)
    out += f"xref\n0 {len(bodies) + 1}\n0000000000 65535 f \n".encode()
    for num in sorted(bodies):
        out += f"{offsets[num]:010d} 00000 n \n".encode()
    out += f"trailer\n<< /Size {len(bodies) + 1} /Root 1 0 R >>\nstartxref\n{xref}\n%%EOF\n".encode()
    return bytes(out)


PAGES = [["Pump manual (rev 2)", "Torque: 45 Nm \\ check"], [], ["Seal 80 °C", "µm"]]


@pytest.mark.parametrize("compress", [False, True])
def test_reads_pages_in_order(compress):
    got = read_pdf(make_pdf(PAGES, compress))
    assert len(got) == 3
    assert got[0].split() == "Pump manual (rev 2) Torque: 45 Nm \\ check".split()
    assert got[1].strip() == ""
    assert got[2].split() == ["Seal", "80", "°C", "µm"]


@pytest.mark.parametrize("data", [b"", b"hello", make_pdf(PAGES)[:-60],
                                  make_pdf(PAGES)[:200], b"%PDF-1.4\n%%EOF\n"])
def test_broken_files_raise(data):
    with pytest.raises(PdfError):
        read_pdf(data)


def test_spark_job_keeps_error_rows(spark):
    good, bad = make_pdf(PAGES, True), make_pdf(PAGES)[:150]
    rows = [("dbfs:/m/a.pdf", good), ("dbfs:/m/b.PDF", bad), ("dbfs:/m/c.txt", b"text"),
            ("s3a:/m/d.pdf", good), ("dbfs:/m/e.pdf", b"")]
    listing = spark.createDataFrame(rows, "path string, content binary")
    parsed = pdf_src.parse_files(listing)
    counts = {r.path: (r.number_of_pages, r.error is None)
              for r in pdf_src.page_counts(parsed).collect()}
    assert counts == {"dbfs:/m/a.pdf": (3, True), "dbfs:/m/b.PDF": (None, False),
                      "s3a:/m/d.pdf": (3, True), "dbfs:/m/e.pdf": (None, False)}
    pages = pdf_src.page_rows(parsed).where("path = 'dbfs:/m/a.pdf'").orderBy("page_no")
    assert [r.page_no for r in pages.collect()] == [1, 2, 3]
    docs = {r.file_path: r for r in pdf_src.documents(parsed).collect()}
    assert set(docs) == {"/m/a.pdf", "/m/b.PDF", "/m/e.pdf"}
    assert docs["/m/a.pdf"].number_of_pages == len(docs["/m/a.pdf"].content) == 3
    assert docs["/m/b.PDF"].content is None and docs["/m/b.PDF"].error


def test_an_unknown_encoding_leaves_only_its_page_blank():
    data = make_pdf(PAGES, compress=True).replace(b"/FlateDecode", b"/OtherDecode", 1)
    got = read_pdf(data)
    assert len(got) == 3 and got[0] == "" and got[2]


def test_only_new_and_changed_files_are_parsed(spark, tmp_path):
    log = tmp_path / "parsed"
    log.mkdir()

    def extractor(data):
        (log / uuid.uuid4().hex).write_bytes(data)
        return read_pdf(data)

    def run(files):
        listing = spark.createDataFrame([(f"dbfs:/{p}", len(d), dt.datetime(2024, 1, day), bytearray(d)) for p, d, day in files],
                                        "path string, length long, modification_time timestamp, content binary")
        known = set(log.iterdir())
        rows = refresh_documents(spark, listing, str(tmp_path / "pages"), extractor=extractor).collect()
        read = sorted(f.read_bytes() for f in set(log.iterdir()) - known)
        return {r.file_path: (r.state, r.number_of_pages, r.error is None) for r in rows}, read

    one, two, bad = make_pdf([["one"]]), make_pdf([["two"], []]), b"no PDF"
    first = [("a.pdf", one, 1), ("b.pdf", two, 1), ("bad.pdf", bad, 1), ("gone.pdf", one, 1), ("x.txt", one, 1)]
    rows, read = run(first)
    assert {r[0] for r in rows.values()} == {"new"} and len(rows) == 4 and read == sorted([one, two, bad, one])
    later = [("a.pdf", one, 1), ("b.pdf", one, 2), ("bad.pdf", bad, 1), ("c.PDF", two, 1)]
    want = {"/a.pdf": ("unchanged", 1, True), "/b.pdf": ("changed", 1, True), "/bad.pdf": ("unchanged", None, False),
            "/c.PDF": ("new", 2, True)}
    assert run(later) == (want, sorted([one, two]))
    assert run(later) == ({p: ("unchanged", *r[1:]) for p, r in want.items()}, [])
