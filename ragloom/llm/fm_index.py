"""Words of a vocabulary block that differ from a query by one letter.

The block's words, with a delimiter between them, are indexed by the ranks of
their suffixes (an FM-index): all places that follow the same letters form one
interval of ranks, and adding a letter maps an interval to a smaller one by two
binary searches. The search scheme for one error matches the first part of a
word exactly and walks over the rest with one insertion, deletion or
replacement. Searched once forwards and once backwards, with the words reversed,
it finds errors in either half.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

END = 0  # the delimiter, below all letters


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Where the suffixes of ``text`` begin, in ascending order."""
    n = len(text)
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64) + 1  # 0 is beyond the end
    bits = int(rank.max()).bit_length()
    width = min(63 // bits, n)
    key = np.zeros(n, np.int64)
    for k in range(width):  # the first letters of a suffix in one number
        key = (key << bits) | np.concatenate([rank[k:], np.zeros(k, np.int64)])
    while True:
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        new = np.ones(n, bool)
        new[1:] = ordered[1:] != ordered[:-1]
        if new.all():
            return order
        rank[order] = np.cumsum(new)
        key = rank * (n + 1) + np.concatenate([rank[width:], np.zeros(min(width, n), np.int64)])[:n]
        width *= 2


@dataclass
class Patterns:
    """Words laid end to end, each closed by the delimiter."""

    letters: np.ndarray
    first: np.ndarray
    size: np.ndarray  # without the delimiter

    @classmethod
    def of(cls, words: list[str], backward: bool) -> Patterns:
        joined = "".join((w[::-1] if backward else w) + "\0" for w in words)
        letters = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        last = np.flatnonzero(letters == END)
        first = np.concatenate([[0], last[:-1] + 1]) if len(last) else last
        return cls(letters, first, last - first)

    def at(self, word: np.ndarray, place: np.ndarray | int) -> np.ndarray:
        return self.letters[self.first[word] + place]

    def run_begins(self) -> np.ndarray:
        """For each letter, where in its word the run of equal letters around it begins."""
        n = len(self.letters)
        new = np.ones(n, bool)
        new[1:] = self.letters[1:] != self.letters[:-1]
        begin = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        return begin - np.repeat(self.first, self.size + 1)


class WordIndex:
    """An FM-index over distinct words, read letter by letter from their start."""

    def __init__(self, words: list[str], backward: bool = False):
        self.backward = backward
        # Adding a letter to a match extends it to the left in the text, so
        # the text holds the words the other way round.
        text = np.concatenate([[END], Patterns.of(words, not backward).letters])
        order = suffix_order(text)
        self.n, self.begins = len(text), order
        self.before = text[order - 1]  # the letter in front of each suffix
        self.ranks = np.sort(self.before * (self.n + 1) + np.arange(self.n))
        self.word_at = np.cumsum(text == END) - 1  # the word behind each delimiter
        self.all = len(words) + 1  # suffixes that begin with the delimiter

    def extend(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals after one more letter; empty where it does not occur."""
        base = letter * (self.n + 1)
        return np.searchsorted(self.ranks, base + low), np.searchsorted(self.ranks, base + high)

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """(query, letter, low, high) for every letter that can follow an interval.

        Intervals reached by equally many letters are equal or apart, so the
        work is bounded by the number of words, however many queries share one.
        """
        starts, of = np.unique(low, return_inverse=True)
        ends = np.zeros(len(starts), np.int64)
        ends[of] = high
        width = ends - starts
        node = np.repeat(np.arange(len(starts)), width)
        place = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width) + starts[node]
        letter = self.before[place]
        pair = np.unique(node[letter != END] << 21 | letter[letter != END])  # code points have 21 bits
        node, letter = pair >> 21, pair & ((1 << 21) - 1)
        new_low, new_high = self.extend(starts[node], ends[node], letter)
        begin, end = np.searchsorted(node, of), np.searchsorted(node, of, "right")
        many = end - begin
        query = np.repeat(np.arange(len(low)), many)
        take = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + begin[query]
        return query, letter[take], new_low[take], new_high[take]

    def one_apart(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(query, word) for each pair that differs by one inserted, deleted or
        replaced letter, with both equal in the query's first half.

        Backwards, "first" means last, and pairs that are also equal in the
        other half are left out, as the forward search has them. So both
        searches together give every pair once.
        """
        p = Patterns.of(words, self.backward)
        exact = p.size - p.size // 2 if self.backward else p.size // 2
        run = p.run_begins()
        query = np.arange(len(words))
        low, high = np.zeros(len(words), np.int64), np.full(len(words), self.all)
        wrong = [np.zeros(0, np.int64)] * 3  # (query, low, high) with the error behind them
        found = []
        for step in range(int(p.size.max()) + 1 if len(words) else 0):
            letter = p.at(query, step)
            open_ = np.flatnonzero(step >= exact[query])
            q, begin, end, expected = query[open_], low[open_], high[open_], letter[open_]
            of, other, new_low, new_high = self.branches(begin, end)
            differs = other != expected[of]  # so an insertion goes behind a run of its letter
            of, other, new_low, new_high = of[differs], other[differs], new_low[differs], new_high[differs]
            inserted = np.ones(len(of), bool)
            skipped = expected != END
            skipped[skipped] = p.at(q[skipped], step + 1) != expected[skipped]  # the last of a run
            if self.backward:
                edge = exact[q]
                before = p.first[q] + max(step - 1, 0)
                same_run = (run[before] <= edge)[of] & (p.letters[before][of] == other)
                inserted = (step > edge)[of] & ~same_run
                skipped &= run[p.first[q] + step] > edge - 1
            replaced = expected[of] != END
            join = lambda *parts: [np.concatenate(column) for column in zip(*parts)]
            q1, low1, high1 = join(wrong, (q[of][inserted], new_low[inserted], new_high[inserted]))
            expected1 = p.at(q1, step)
            low1, high1 = self.extend(low1, high1, expected1)
            alive, done = high1 > low1, expected1 == END
            end_of = alive & done
            found.append((q1[end_of], self.word_at[self.begins[low1[end_of]]]))
            on = alive & ~done
            wrong = join((q1[on], low1[on], high1[on]), (q[of][replaced], new_low[replaced], new_high[replaced]),
                         (q[skipped], begin[skipped], end[skipped]))
            low, high = self.extend(low, high, letter)
            on = (high > low) & (letter != END)
            query, low, high = query[on], low[on], high[on]
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])
