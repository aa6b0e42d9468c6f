"""Names of people are replaced everywhere, whole, and alike in every run."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from ragloom.functions.names import NameIndex, TitledNames, replace_spans
from ragloom.plans import jobs, pseudonyms
from tests.conftest import data_dir

COLUMNS = ["investigation_notes", "resolution_notes"]


class Marked:
    """Finds what stands between angle brackets."""

    def load(self):
        return re.compile("<([^>]*)>").findall


def _plain_replace(text: str, aliases: dict[str, str]) -> str:
    """Try every name at every place, the longest first."""
    out, at = "", 0
    inside = lambda i: 0 <= i < len(text) and text[i].isalnum()
    while at < len(text):
        fits = [n for n in aliases if text.startswith(n, at) and not inside(at - 1) and not inside(at + len(n))]
        name = max(fits, key=len, default="")
        out += aliases[name] if name else text[at]
        at += len(name) or 1
    return out


@settings(max_examples=400, deadline=None)
@given(st.text("ab. -", max_size=25), st.sets(st.text("ab. -", min_size=1, max_size=5), max_size=6))
def test_replacing_equals_trying_every_name_everywhere(text, names):
    aliases = {n: f"[{i}]" for i, n in enumerate(sorted(names))}
    assert replace_spans(text, NameIndex(aliases.items()).spans(text)) == _plain_replace(text, aliases)


def test_pseudonyms_are_whole_shared_and_kept(spark, tmp_path):
    # Made-up people.
    notes = [(1, "<Ana Roy> and <ana roy> saw <Ana>", None), (2, "Ana Roy; Anabel, Aná, Ana2\r\n", "ANA Ana  Roy"), (3, "", "<>")]
    df = spark.createDataFrame(notes, "id long, investigation_notes string, resolution_notes string")
    run = lambda rows, name: {r.id: r for r in pseudonyms.notes_without_names(
        spark, rows, COLUMNS, Marked(), str(tmp_path / name), str(tmp_path / "names")).collect()}
    first = run(df, "first")
    roy, same, ana = re.fullmatch("<(.+)> and <(.+)> saw <(.+)>", first[1].investigation_notes).groups()
    assert roy == same != ana and "ana" not in (roy + ana).lower() and first[1].resolution_notes is None
    assert first[2].investigation_notes == f"{roy}; Anabel, Aná, Ana2\r\n"
    assert first[2].resolution_notes == f"ANA {ana}  Roy" and first[3][1:] == ("", "<>")
    more = spark.createDataFrame([(4, "<Bo> met Ana Roy", "<ANA>")], df.schema)
    later = run(more, "later")[4]
    assert later.investigation_notes.endswith(f" met {roy}") and later.resolution_notes == f"<{ana}>"


def test_blocks_of_names_replace_like_one(spark):
    names = spark.createDataFrame([(f"N{i}", f"p{i}") for i in range(12)] + [("N1 N2", "pair")], "name string, alias string")
    df = spark.createDataFrame([(1, "N1 N2 N3, N11 N12"), (2, None)], "id long, t string")
    for size in (6, 1000):
        got = pseudonyms.replace_names(spark, df, ["t"], names, block_names=size).collect()
        assert {r.id: r.t for r in got} == {1: "pair p3, p11 N12", 2: None}


def test_notes_change_only_where_a_name_stood(spark):
    folder = data_dir("odd")
    before = {r.id: r for r in jobs.notes_dedupe_latest(spark, folder).select("id", *COLUMNS).collect()}
    after = {r.id: r for r in jobs.notes_without_names(spark, folder).collect()}
    find = TitledNames().load()
    names = {n for r in before.values() for t in r[1:] if t for n in find(t)}
    whole = re.compile(r"(?<!\w)(?:" + "|".join(map(re.escape, sorted(names, key=len, reverse=True))) + r")(?!\w)")
    assert names and after.keys() == before.keys()
    for id_, row in before.items():
        for old, new in zip(row[1:], after[id_][1:]):
            assert (old is None) == (new is None)
            if old is not None:
                assert whole.sub("*", old) == re.sub("Person-[0-9a-f]{32}", "*", new)
