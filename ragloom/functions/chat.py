"""Chat models callable from executors, and the prompts the jobs use.

A chat model is a picklable object with an ``id`` and
``complete(requests) -> list[str]``: n JSON request bodies in the
``{"messages": [...], "max_tokens"?}`` shape to n JSON response bodies in
the ``{"choices": [{"message": {"role", "content"}}]}`` shape, in order. It
may raise; the calling operator retries and records errors.

The offline default is extractive: it answers with the first words of the
prompt's context block (or "I don't know" when the block is empty). It
checks the dataflow and is not a language model.
"""

from __future__ import annotations

import json
import re

CONTEXT_OPEN = "<<<"
CONTEXT_CLOSE = ">>>"

_NOTES = "Notes:\n" + CONTEXT_OPEN + "\n{context}\n" + CONTEXT_CLOSE + "\n"

# Answers come from the notes alone, from a colleague who knows the plant, may
# turn down other topics, admits not knowing, and is brief.
QA_TEMPLATE = (
    "A colleague at the plant asks for your advice as a maintenance engineer.\n"
    "- Use only what the notes between the marks say.\n"
    "- Reply \"I don't know\" where they hold no answer; never guess.\n"
    "- You are free to turn down topics other than plant equipment.\n"
    "- Reply in at most 100 words.\n" + _NOTES + "Asked: {question}"
)

ISSUES_TEMPLATE = (
    "The notes between the marks report faults that resemble the one asked "
    "about. Name what went wrong in them, the most frequent first, in at most "
    "100 words.\n" + _NOTES + "Asked: {question}"
)

RESOLUTIONS_TEMPLATE = (
    "The notes between the marks record repairs of faults that resemble the one "
    "asked about. Say which repairs worked, in at most 100 words.\n" + _NOTES +
    "Asked: {question}"
)

DOCUMENT_TEMPLATE = (
    "Summarise what the manuals say about the question below in 200 words or "
    "less.\nContext:\n" + CONTEXT_OPEN + "\n{context}\n" + CONTEXT_CLOSE +
    "\nQuestion: {question}"
)

CHUNK_SUMMARY_TEMPLATE = (
    "Summarise the maintenance note below in 100 words or less.\nContext:\n" +
    CONTEXT_OPEN + "\n{context}\n" + CONTEXT_CLOSE
)

HISTORY_TEMPLATE = (
    "Between the marks are fault and repair notes of one machine, or summaries "
    "of such notes. Summarise its faults and their fixes in at most 100 words.\n" +
    CONTEXT_OPEN + "\n{context}\n" + CONTEXT_CLOSE
)

MAP_TEMPLATE = (
    "Answer the question below from this one maintenance note only, in 100 "
    "words or less.\nContext:\n" + CONTEXT_OPEN + "\n{context}\n" +
    CONTEXT_CLOSE + "\nQuestion: {question}"
)

REDUCE_TEMPLATE = (
    "Combine the partial answers below into one answer to the question, in "
    "100 words or less.\nContext:\n" + CONTEXT_OPEN + "\n{context}\n" +
    CONTEXT_CLOSE + "\nQuestion: {question}"
)

FACTS_TEMPLATE = (
    "List every fault in the maintenance note between the marks. Reply with a "
    "JSON array only, one object per fault, with the members component, fault "
    "and cause; use null for what the note does not say.\n" +
    CONTEXT_OPEN + "\n{context}\n" + CONTEXT_CLOSE
)

_WORD_LIMIT = re.compile(r"in (?:at most )?(\d+) words")


def response_body(content: str | None, role: str = "assistant") -> str:
    return json.dumps({"choices": [{"index": 0, "message":
                                    {"role": role, "content": content}}]})


class ExtractiveChat:
    """Deterministic offline chat model.

    Replies with the first N words of the context block between the
    ``<<<`` and ``>>>`` lines of the last user message, where N is the word
    limit the prompt asks for (default 100), or "I don't know" when the
    block is empty.
    """

    id = "extractive-v1"

    def __init__(self, default_words: int = 100):
        self.default_words = default_words

    def load(self) -> "ExtractiveChat":
        return self

    @staticmethod
    def _block(prompt: str) -> str:
        """The text between the marks."""
        a = prompt.find(CONTEXT_OPEN + "\n")
        b = prompt.rfind("\n" + CONTEXT_CLOSE)
        return prompt[a + len(CONTEXT_OPEN) + 1:b] if 0 <= a < b else ""

    def _answer(self, prompt: str) -> str:
        m = _WORD_LIMIT.search(prompt)
        limit = int(m.group(1)) if m else self.default_words
        words = self._block(prompt).split()
        return " ".join(words[:limit]) if words else "I don't know"

    def complete(self, requests: list[str]) -> list[str]:
        out = []
        for r in requests:
            msgs = json.loads(r)["messages"]
            user = [m for m in msgs if m.get("role") == "user"]
            out.append(response_body(self._answer(user[-1]["content"] if user else "")))
        return out


class SentenceFacts(ExtractiveChat):
    """Deterministic offline stand-in for a model that lists faults: every
    sentence of the note is a fault, without component or cause."""

    id = "sentence-facts-v1"

    def _answer(self, prompt: str) -> str:
        sentences = [t.strip() for t in re.split(r"(?<=[.!?])\s+", self._block(prompt))]
        return json.dumps([{"component": None, "fault": t, "cause": None} for t in sentences if t])
