"""Names of people in note texts: finders, and replacing whole occurrences.

A name finder is any object with ``load()``, called once per task, which returns
a function from a text to the names in it, spelled as there.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterable

# A title before a name, and what may follow it: capitalised words, initials,
# or the staff number that stands for a person ("Technician T-704").
_TITLED = re.compile(r"\b(?:[Tt]echnician|[Ee]ngineer|[Ii]nspector|[Ss]upervisor|[Ff]itter|M(?:rs?|s)\.?|Dr\.?)[  ]+"
                     r"([A-Z]-?\d+|(?:[A-Z]\.[ ]?)*[A-Z][^\W\d_]+(?:[ -][A-Z][^\W\d_]+)*)")


class TitledNames:
    """Finds what follows a title such as "Technician" or "Mr"."""

    def load(self) -> Callable[[str], list[str]]:
        return _TITLED.findall


def _in_word(char: str) -> bool:
    return unicodedata.category(char)[0] in "LMN"


def _first_word(name: str) -> tuple[int, str]:
    """(start, text) of the first run of letters, marks and numbers; the text is
    empty where there is none."""
    start = next((i for i, c in enumerate(name) if _in_word(c)), len(name))
    end = next((i for i in range(start, len(name)) if not _in_word(name[i])), len(name))
    return start, name[start:end]


class NameIndex:
    """Names by their first word, for finding all of them in one pass over a text."""

    def __init__(self, aliases: Iterable[tuple[str, str]]):
        self.by_word, self.wordless = defaultdict(list), []
        for name, alias in aliases:
            start, word = _first_word(name)
            if word:
                self.by_word[word].append((start, name, alias))
            else:
                self.wordless.append((0, name, alias))

    def spans(self, text: str) -> list[tuple[int, int, str]]:
        """(start, end, alias) of every whole occurrence; they may overlap."""
        found, at = [], 0
        while at < len(text):
            end = at
            while end < len(text) and _in_word(text[end]):
                end += 1
            # Names without a word of their own may start at any other place.
            found += self._here(text, at, self.by_word.get(text[at:end], ()) if end > at else self.wordless)
            at = max(end, at + 1)
        return found

    @staticmethod
    def _here(text: str, at: int, names: Iterable[tuple[int, str, str]]) -> list[tuple[int, int, str]]:
        """Those ``names`` whose first word stands at ``at``."""
        found = []
        for offset, name, alias in names:
            start = at - offset
            end = start + len(name)
            if (start >= 0 and text.startswith(name, start) and not (start and _in_word(text[start - 1]))
                    and not (end < len(text) and _in_word(text[end]))):
                found.append((start, end, alias))
        return found


def replace_spans(text: str, spans: Iterable[tuple[int, int, str]]) -> str:
    """Replace spans from left to right, the longest first where several start."""
    out, done = [], 0
    for start, end, alias in sorted(spans, key=lambda s: (s[0], -s[1])):
        if start >= done:
            out += [text[done:start], alias]
            done = end
    return "".join([*out, text[done:]])
