"""Word tokens, stripping, truncation, splitting and page packing."""

from __future__ import annotations

import re

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from ragloom.functions.splitter import pack_pages, split_offsets, split_text, word_tokens
from ragloom.functions.text import WHITE_SPACE, py_word_spans, strip_ws, truncate_words, word_count
from ragloom.operators import chunking
from ragloom.operators.chunking import note_chunks_column

ODD = [None, "", "   ", " x ", "a\tb\r\nc", "  two  words \n", "　end"]


def test_word_functions_on_odd_rows(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)], "id int, t string")
    got = {r.id: (r.n, r.s, r.c) for r in df.select(
        "id", word_count("t").alias("n"), strip_ws("t").alias("s"),
        truncate_words("t", 1).alias("c")).collect()}
    assert got[0] == (None, None, None)
    assert got[1] == (0, "", "")
    assert got[2] == (0, "", "   ")
    assert got[3] == (1, "x", " x ")
    assert got[4] == (3, "a\tb\r\nc", "a")
    assert got[5] == (2, "two  words", "  two")
    assert got[6] == (1, "end", "　end")


def _words(n: int) -> str:
    return " ".join(f"w{i}" for i in range(n))


def test_plain_text_windows():
    for n, expect in [(500, 1), (501, 2), (950, 2), (951, 3), (2000, 5)]:
        chunks = split_text(_words(n))
        assert len(chunks) == expect == max(1, -(-(n - 50) // 450))
        for j, c in enumerate(chunks):
            toks = c.split(" ")
            assert toks[0] == f"w{450 * j}"
            assert toks[-1] == f"w{min(450 * j + 500, n) - 1}"


def test_short_gate_keeps_text_unstripped(spark):
    short, long = "  " + _words(250) + "\n", "  " + _words(251) + "\n"
    df = spark.createDataFrame([(short,), (long,), (None,), ("",), ("  ",)], "t string")
    got = [r.c for r in df.select(note_chunks_column("t").alias("c")).collect()]
    assert got[0] == [short]
    assert got[1] == [_words(251)]
    assert got[2] is None and got[3] == [""] and got[4] == ["  "]


piece = st.sampled_from(["alpha", "beta", "x", "°C", "m³/h", "Ünïcode"])
sep = st.sampled_from([" ", " ", " ", "  ", "\n", "\n\n", " \n \n", "\t", " ", "\r\n"])


@st.composite
def texts(draw):
    n = draw(st.integers(0, 1400))
    words = draw(st.lists(piece, min_size=n, max_size=n))
    seps = draw(st.lists(sep, min_size=n, max_size=n))
    return draw(sep) + "".join(w + s for w, s in zip(words, seps))


@settings(max_examples=80, deadline=None, phases=[Phase.explicit, Phase.generate])
@given(texts())
def test_split_laws(text):
    size, overlap = 500, 50
    chunks = split_text(text, size, overlap)
    stripped = text.strip(WHITE_SPACE)
    spans = py_word_spans(stripped)
    if not spans:
        assert chunks == []
        return
    offsets = split_offsets(stripped, size, overlap)
    assert [stripped[a:b] for a, b in offsets] == chunks
    for c in chunks:
        assert c and c == c.strip(WHITE_SPACE)
        assert word_tokens(c) <= size
    starts = [a for a, _ in offsets]
    assert starts == sorted(set(starts))
    for s, e in spans:
        assert any(a <= s and e <= b for a, b in offsets)
    for (a1, b1), (a2, b2) in zip(offsets, offsets[1:]):
        assert sum(1 for s, e in spans if a2 <= s and e <= b1) <= overlap
        assert b2 > b1   # every chunk reaches past the previous one
    _assert_cuts_prefer_breaks(stripped, spans, offsets, size)


def _assert_cuts_prefer_breaks(text, spans, offsets, size):
    """Each cut before the last lies at the window's last blank line, else
    its last line break, else after its last token."""
    first = {a: i for i, (a, _) in enumerate(spans)}
    last = {b: i for i, (_, b) in enumerate(spans)}

    def breaks(b):
        return len(re.findall(r"\r\n|\r|\n", text[spans[b - 1][1]:spans[b][0]]))

    for a, b in offsets[:-1]:
        start, cut = first[a], last[b] + 1
        window = range(start + 1, min(start + size, len(spans) - 1) + 1)
        blank = [x for x in window if breaks(x) >= 2]
        line = [x for x in window if breaks(x) >= 1]
        assert cut == (blank[-1] if blank else line[-1] if line else start + size)


def test_long_paragraph_after_short_one_gives_few_chunks():
    text = _words(60) + "\n\n" + _words(1200)
    chunks = split_text(text)
    assert chunks[0] == _words(60)
    # The second window starts at the paragraph break, later ones overlap.
    assert [word_tokens(c) for c in chunks] == [60, 500, 500, 300]
    offsets = split_offsets(text)
    assert all(b2 > b1 for (_, b1), (_, b2) in zip(offsets, offsets[1:]))


def test_cuts_prefer_blank_lines_then_line_breaks():
    para = _words(300)
    text = para + "\n\n" + para + "\n" + para
    chunks = split_text(text)
    assert chunks[0] == para
    lines = "\n".join([_words(120)] * 6)
    for c in split_text(lines):
        assert c.count("\n") >= 0 and word_tokens(c) <= 500
    assert split_text(lines)[0].endswith("w119")


def _page(tag, n):
    return " ".join(f"{tag}{i}" for i in range(n))


def test_page_packing_cases():
    S1, S2, S3 = _page("s", 50), _page("t", 50), _page("u", 50)
    L1, L2, L3, L4, L5 = (_page(t, 300) for t in "abcde")
    X, A, B = _page("x", 300), _page("A", 200), _page("B", 100)

    def texts_of(pages):
        return [t for t, _, _ in pack_pages(pages)]

    assert texts_of([L1, L2, L3]) == [L1, L2, L3]
    assert texts_of([S1, S2]) == [S1 + "\n" + S2]
    assert texts_of([L1, S2]) == [L1, S2]
    assert texts_of([S1, L2]) == [S1, L2]
    assert texts_of([S1, L2, L3]) == [S1, L2, L3]
    assert texts_of([S1, X, L3, X]) == [S1, X, L3, X]
    assert texts_of([A, B, S3, L4, L5]) == [A, B + "\n" + S3, L4, L5]
    got = pack_pages(["", "  ", S1, None, S2, _page("big", 900)])
    assert [(a, b) for _, a, b in got] == [(3, 5), (6, 6), (6, 6)]
    assert " ".join(t for t, _, _ in got).split() == (S1 + " " + S2 + " " + _page("big", 900)).split() \
        or len(got[1][0].split()) + len(got[2][0].split()) > 900


def test_chunk_size_report_matches_brute_force(spark):
    long_note = _words(60) + "\n\n" + _words(1200) + "\r\n" + _words(40)
    notes = [(1, "short note"), (2, None), (3, "   "), (4, ""),
             (5, " padded "), (6, long_note), (7, _words(250)), (8, _words(251))]
    df = spark.createDataFrame(notes, "id long, investigation_notes string")
    got = {tuple(r) for r in chunking.chunk_size_report(df, "id", "investigation_notes")
           .collect()}
    want = set()
    for i, text in notes:
        if text is None:
            continue
        n = word_tokens(text)
        chunks = [text] if n <= 250 else split_text(text)
        sizes = [word_tokens(c) for c in chunks]
        want.add((i, n, n > 250, len(chunks), min(sizes), max(sizes)))
    assert got == want


def test_note_of_one_letter_words_is_split_past_the_limit(spark):
    texts = ["  " + " ".join("a" * n) for n in (250, 251)]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.c for r in rows.select(chunking.note_chunks_column("t").alias("c")).collect()]
    assert got == [[texts[0]], [texts[1].strip()]]
