"""Token-bounded text splitting and page packing, per text.

These are the small per-row helpers that chunking UDFs call on executors.
They count word tokens (runs of non-white-space characters), which add up
exactly across white space, so a chunk's size is known without recounting.

Splitting rule: a text of at most ``size`` tokens is one chunk. Otherwise
windows of ``size`` tokens are cut at the last blank line inside the window,
else at the last line break, else after the window's last token; the next
window starts ``overlap`` tokens before the cut (but always after the
previous start). If that window would end at or before the previous cut
(a paragraph or line boundary in the overlap and none after it), it starts
at that boundary instead, so every chunk adds new tokens and a long
paragraph never yields a run of nearly identical chunks. Every chunk is a
stripped substring of the stripped text.
"""

from __future__ import annotations

import bisect
import re

from ragloom.functions.text import WHITE_SPACE, py_word_spans

_LINE_BREAK = re.compile(r"\r\n|\r|\n")


def _boundaries(text: str, spans: list[tuple[int, int]]):
    """Token boundaries that fall on a blank line and on a line break.

    Boundary ``b`` (1 <= b < n) is the gap between token b-1 and token b.
    """
    blank, line = [], []
    for b in range(1, len(spans)):
        gap = text[spans[b - 1][1]:spans[b][0]]
        breaks = len(_LINE_BREAK.findall(gap))
        if breaks >= 2:
            blank.append(b)
            line.append(b)
        elif breaks == 1:
            line.append(b)
    return blank, line


def _last_in(bounds: list[int], lo: int, hi: int) -> int | None:
    """Largest boundary in (lo, hi], or None."""
    i = bisect.bisect_right(bounds, hi) - 1
    if i >= 0 and bounds[i] > lo:
        return bounds[i]
    return None


def split_offsets(s: str, size: int = 500, overlap: int = 50) -> list[tuple[int, int]]:
    """(start, end) character offsets of the chunks of an already stripped text."""
    if not 0 <= overlap < size:
        raise ValueError("need 0 <= overlap < size")
    spans = py_word_spans(s)
    n = len(spans)
    if n == 0:
        return []
    if n <= size:
        return [(spans[0][0], spans[-1][1])]
    blank, line = _boundaries(s, spans)
    out = []
    start, prev_cut = 0, 0
    while True:
        while True:
            end_max = start + size
            if end_max >= n:
                cut = n
                break
            cut = _last_in(blank, start, end_max)
            if cut is None:
                cut = _last_in(line, start, end_max)
            if cut is None:
                cut = end_max
            if cut > prev_cut:
                break
            # The window would end inside the previous chunk, at a paragraph
            # or line boundary in the overlap: start the window there.
            start = cut
        out.append((spans[start][0], spans[cut - 1][1]))
        if cut >= n:
            return out
        prev_cut = cut
        start = max(start + 1, cut - overlap)


def split_text(text: str | None, size: int = 500, overlap: int = 50) -> list[str]:
    """Split ``text`` into overlapping chunks of at most ``size`` tokens."""
    if text is None:
        return []
    s = text.strip(WHITE_SPACE)
    if not s:
        return []
    if len(py_word_spans(s)) <= size:
        return [s]
    return [s[a:b] for a, b in split_offsets(s, size, overlap)]


def word_tokens(text: str) -> int:
    return len(py_word_spans(text))


def pack_pages(pages: list[str | None] | None, pack_limit: int = 250,
               size: int = 500, overlap: int = 50) -> list[tuple[str, int, int]]:
    """Pack consecutive short pages into chunks and split long ones.

    Blank pages are skipped. A page joins the buffer after a line break
    while the buffer stays within ``pack_limit`` tokens; otherwise the
    buffer is emitted and restarted with that page. The buffer is emitted at
    the end too. An emitted buffer is stripped and kept whole up to
    ``size`` tokens, else split as in :func:`split_text`.

    Returns ``(chunk_text, first_page, last_page)`` with 1-based page
    positions; page order and every token are preserved.
    """
    if pages is None:
        return []
    out: list[tuple[str, int, int]] = []
    buf, buf_tokens, first, last = None, 0, 0, 0

    def emit():
        text = buf.strip(WHITE_SPACE)
        if not text:
            return
        if word_tokens(text) <= size:
            out.append((text, first, last))
        else:
            out.extend((c, first, last) for c in split_text(text, size, overlap))

    for pos, page in enumerate(pages, start=1):
        if page is None or not page.strip(WHITE_SPACE):
            continue
        t = word_tokens(page)
        if buf is not None and buf_tokens + t <= pack_limit:
            buf, buf_tokens, last = buf + "\n" + page, buf_tokens + t, pos
            continue
        if buf is not None:
            emit()
        buf, buf_tokens, first, last = page, t, pos, pos
    if buf is not None:
        emit()
    return out
