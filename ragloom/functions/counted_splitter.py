"""Text splitting for tokenizers whose counts do not add up.

A subword tokenizer may encode a text into fewer or more tokens than its parts.
So every chunk is counted by itself: from a start, the furthest end that still
fits is searched, beginning where the counts of single words suggest. Cuts
prefer blank lines, then line breaks, then white space, and fall inside a word
only if it alone is too long.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import accumulate

from ragloom.functions.text import WHITE_SPACE, py_word_spans

_LINE_BREAK = re.compile(r"\r\n|\r|\n")


def furthest(fits: Callable[[int], bool], low: int, high: int, guess: int) -> int:
    """The end of the run of values from ``low`` for which ``fits`` holds.

    ``fits(low)`` is taken for granted. Steps away from ``guess`` double, so a
    good guess needs few tests.
    """
    good, bad, step = low, high + 1, 1
    at = min(max(guess, low + 1), high)
    while bad - good > 1:
        if fits(at):
            good, at = at, at + step
        else:
            bad, at = at, at - step
        step *= 2
        at = min(max(at, good + 1), bad - 1)
    return good


def word_pieces(text: str, count: Callable[[str], int], size: int) -> list[tuple[int, int]]:
    """Spans of the words of ``text``; words over ``size`` tokens come in parts that fit."""
    out = []
    for begin, end in py_word_spans(text):
        while end - begin > 1 and count(text[begin:end]) > size:
            cut = furthest(lambda e: count(text[begin:e]) <= size, begin + 1, end, begin + size)
            out.append((begin, cut))
            begin = cut
        out.append((begin, end))
    return out


def split_counted(text: str | None, count: Callable[[str], int], size: int = 500, overlap: int = 50,
                  extra: int = 1) -> list[str]:
    """The texts of ``chunk_spans`` after stripping."""
    s = (text or "").strip(WHITE_SPACE)
    return [s[a:b] for a, b in chunk_spans(s, count, size, overlap, extra)]


def chunk_spans(s: str, count: Callable[[str], int], size: int, overlap: int, extra: int = 1) -> list[tuple[int, int]]:
    """(begin, end) in a stripped text of chunks of at most ``size`` tokens each, with shared text of at most ``overlap``.

    ``count`` gives the tokens of a text, of which ``extra`` are not its own (a
    start token); they do not count for the overlap. Chunks are stripped, start
    ever later, and together hold every character but white space.
    """
    if not s:
        return []
    if count(s) <= size:
        return [(0, len(s))]
    spans = word_pieces(s, count, size)
    n = len(spans)
    total = list(accumulate((count(s[a:b]) - extra for a, b in spans), initial=0))
    breaks = [len(_LINE_BREAK.findall(s[spans[b - 1][1]:spans[b][0]])) for b in range(1, n)] + [0]
    cost = lambda i, j: count(s[spans[i][0]:spans[j - 1][1]])
    reach = lambda i: furthest(lambda j: cost(i, j) <= size, i + 1, n,
                               i + sum(t - total[i] < size for t in total[i + 1:i + size + 1]))
    out, start, done = [], 0, 0
    while done < n:
        end = reach(start)
        if end <= done:  # the shared text leaves no room for a new word
            start = done
            end = reach(start)
        if end < n:
            cuts = [b for b in range(max(start, done) + 1, end + 1) if breaks[b - 1]]
            blank = [b for b in cuts if breaks[b - 1] > 1]
            end = (blank or cuts or [end])[-1]
        out.append((spans[start][0], spans[end - 1][1]))
        done = end
        back = end
        while back - 1 > start and cost(back - 1, end) - extra <= overlap:
            back -= 1
        start = back
    return out
