"""Chunks counted by a tokenizer keep their limits, whatever the tokenizer."""

from __future__ import annotations

import os
import random
import re

import pytest
from sentencepiece import SentencePieceProcessor

from ragloom.functions import text as text_functions
from ragloom.functions.counted_splitter import chunk_spans, furthest, split_counted
from ragloom.functions.text import WHITE_SPACE
from ragloom.plans import jobs
from tests.conftest import data_dir


def check_laws(s: str, spans: list[tuple[int, int]], count, size: int, overlap: int) -> None:
    """``spans`` are chunks of the stripped text ``s`` that keep all limits."""
    last, end = -1, 0
    for a, b in spans:
        chunk = s[a:b]
        assert a > last and chunk and chunk == chunk.strip(WHITE_SPACE) and count(chunk) <= size
        assert not s[end:a].strip(WHITE_SPACE)
        shared = s[a:end].strip(WHITE_SPACE)
        assert not shared or count(shared) - 1 <= overlap
        last, end = a, b
    assert not s[end:].strip(WHITE_SPACE)


def odd_count(text: str) -> int:
    """A tokenizer made up for the test: pairs of equal letters cost one token,
    across words too, so counts do not add up."""
    return 1 + len(re.findall(r"(\w)\s*\1|\S", text))


@pytest.mark.parametrize("seed", range(40))
def test_laws_hold_for_counts_that_do_not_add_up(seed):
    rng = random.Random(seed)
    gaps = [" ", " ", " ", "\n", "\n\n", " \r\n\r\n ", " "]
    words = ["".join(rng.choices("aab", k=rng.choice([1, 4, 9, 90]))) for _ in range(rng.choice([3, 40, 150]))]
    text = "".join(w + rng.choice(gaps) for w in words)
    s = text.strip(WHITE_SPACE)
    check_laws(s, chunk_spans(s, odd_count, 30, 6), odd_count, 30, 6)


def test_cuts_prefer_blank_lines_then_line_breaks():
    count = lambda t: len(t.split()) + 1
    assert split_counted("a b\n\nc d\ne f g", count, 6, 0) == ["a b", "c d\ne f g"]
    assert split_counted("a b\nc d e f g", count, 6, 0) == ["a b", "c d e f g"]
    assert split_counted("a b c d e f g", count, 6, 0) == ["a b c d e", "f g"]
    assert split_counted(None, count) == split_counted(" \n", count) == []


def test_furthest_finds_the_last_fit_from_any_guess():
    for guess in range(0, 60, 7):
        assert furthest(lambda x: x <= 37, 1, 50, guess) == 37
        assert furthest(lambda x: True, 1, 50, guess) == 50


def test_chunk_table_keeps_the_model_limits(spark, tmp_path):
    tokenizer = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    count = lambda t: len(tokenizer.encode(t)) + 1
    run = lambda: sorted(map(tuple, jobs.notes_chunk_model_tokens(
        spark, data_dir("odd"), path=str(tmp_path / "chunks")).select(
        "id", "chunk_no", "chunk_exploded", "investigation_notes", "chunk_id").collect()))
    rows = run()
    notes = {}
    for r in rows:
        notes.setdefault((r[0], r[3]), []).append(r[2])
    current = {(r.id, r.investigation_notes) for r in jobs.notes_dedupe_latest(spark, data_dir("odd")).collect()}
    assert set(notes) == {n for n in current if n[1] is not None}
    assert any(len(c) > 1 for c in notes.values())
    for (_, text), chunks in notes.items():
        if count(text) <= 250:
            assert chunks == [text]
        else:
            s = text.strip(WHITE_SPACE)
            spans = chunk_spans(s, count, 500, 50)
            check_laws(s, spans, count, 500, 50)
            assert chunks == [s[a:b] for a, b in spans]
    assert run() == rows


def test_words_that_repeat_are_encoded_once(monkeypatch):
    encoded = []

    class Letters:
        def __init__(self, model_proto):
            pass

        def encode(self, text):
            encoded.append(text)
            return list(text)

    monkeypatch.setattr(text_functions, "SentencePieceProcessor", Letters)
    count = text_functions.subword_counter(b"")
    assert [count(w) for w in ["pump", "leaks", "pump", "pump"]] == [5, 6, 5, 5]
    assert encoded == ["pump", "leaks"]
