"""Asset histories, the reply ledger and proposed resolutions, on made-up notes."""

from __future__ import annotations

import json
import random

import numpy as np
from pyspark.sql import functions as F

from ragloom.functions.chat import HISTORY_TEMPLATE, response_body
from ragloom.operators import search
from ragloom.operators.ledger import complete_once
from ragloom.plans.histories import asset_histories, summarise_groups
from ragloom.plans.resolutions import propose_resolutions


class Recorder:
    """A made-up model that writes down every request and answers with its last words."""

    id = "recorder"

    def __init__(self, path, fails_on: str = "\0"):
        self.path, self.fails_on = str(path), fails_on

    def load(self):
        return self

    def complete(self, requests):
        if any(self.fails_on in r for r in requests):
            raise RuntimeError("overloaded")
        with open(self.path, "a") as f:
            f.writelines(r + "\n" for r in requests)
        return [response_body(" ".join(self.text(r).split()[-130:])) for r in requests]

    @staticmethod
    def text(request: str) -> str:
        return json.loads(request)["messages"][0]["content"].split("<<<\n")[1].split("\n>>>")[0]

    def sent(self) -> list[str]:
        with open(self.path) as f:
            return f.read().splitlines()


def test_every_word_of_a_large_history_reaches_the_model_within_the_budget(spark, tmp_path):
    rng = random.Random(1)
    notes = [(i, "hot" if i % 3 else f"asset {i % 7}", " ".join(f"w{i}_{j}" for j in range(rng.choice([5, 80, 700]))),
              rng.choice([None, "  ", f"fix{i}"])) for i in range(300)]
    notes += [(900, None, "no tag", "x"), (901, "blank", "  ", "x"), (902, "bad", "BROKEN pump", None)]
    df = spark.createDataFrame(notes, "id long, asset_tag string, investigation_notes string, resolution_notes string")
    model = Recorder(tmp_path / "sent", fails_on="BROKEN")
    got = {r.asset_tag: r for r in summarise_groups(
        spark, asset_histories(df), "asset_tag", HISTORY_TEMPLATE, model, slice_texts=40, backoff_seconds=0).collect()}
    assert set(got) == {"hot", "bad"} | {f"asset {i}" for i in range(7)}
    assert got["bad"].summary is None and "overloaded" in got["bad"].error
    assert all(r.summary and r.error is None for t, r in got.items() if t != "bad")
    sent = model.sent()
    assert all(len(json.loads(r)["messages"][0]["content"].split()) <= 2500 for r in sent)
    said = [set(Recorder.text(r).split()) for r in sent]
    words = {w for n in notes[:300] for t in n[2:] for w in (t or "").split()}
    assert words <= set().union(*said)
    hot = {w for n in notes[:300] if n[1] == "hot" for w in n[2].split()}
    assert all(s <= hot | {f"fix{n[0]}" for n in notes if n[1] == "hot"} or not s & hot for s in said)


def test_a_later_run_sends_only_requests_without_a_reply(spark, tmp_path):
    body = lambda text: json.dumps({"messages": [{"role": "user", "content": f"<<<\n{text}\n>>>"}]})
    rows = [(i, None if i == 9 else body(f"t{i % 5}" if i < 8 else "BROKEN")) for i in range(10)]
    requests = spark.createDataFrame(rows, "id long, request string")
    run = lambda model: {r.id: r for r in complete_once(
        spark, requests, model, str(tmp_path / "ledger"), ["id"], batch_requests=2, backoff_seconds=0).collect()}
    first = run(Recorder(tmp_path / "first", fails_on="BROKEN"))
    assert len(Recorder(tmp_path / "first").sent()) == 5
    assert first[8].response is None and "overloaded" in first[8].error and first[9].error == "null request"
    second = run(Recorder(tmp_path / "second"))
    assert [Recorder.text(r) for r in Recorder(tmp_path / "second").sent()] == ["BROKEN"]
    assert second[8].error is None and all(second[i] == first[i] for i in range(8))


def test_large_runs_store_replies_in_a_bounded_number_of_batches(spark, tmp_path):
    rows = [(i, json.dumps({"messages": [{"role": "user", "content": f"<<<\nt{i}\n>>>"}]})) for i in range(20)]
    requests = spark.createDataFrame(rows, "id long, request string")
    root = str(tmp_path / "ledger")
    got = complete_once(spark, requests, Recorder(tmp_path / "sent"), root, ["id"], batch_requests=1, most_batches=3)
    assert got.where("response is not null").count() == 20
    assert len(Recorder(tmp_path / "sent").sent()) == 20
    assert len(list((tmp_path / "ledger" / "versions").glob("v*.json"))) <= 4


def clustered(n: int, dim: int = 8):
    rng = np.random.default_rng(2)
    centers = 20 * rng.normal(size=(5, dim))
    V = (centers[np.arange(n) * 5 // n] + rng.normal(size=(n, dim))).astype(np.float32)
    V[3] = V[4]
    return V


def test_proposals_equal_brute_force(spark):
    V = clustered(240)
    rows = [(i * 7 % 90, f"chunk {i}", [None, "  ", f"fix {i}"][(i * 7 % 90) % 3 if i % 11 else 2],
             [float(x) for x in V[i]]) for i in range(240)]
    idx = spark.createDataFrame(rows, "id long, chunk_exploded string, resolution_notes string, embeddings array<float>")
    has = lambda r: bool((r[2] or "").strip())
    resolved = [i for i, r in enumerate(rows) if has(r)]
    opened = {r[0] for r in rows} - {rows[i][0] for i in resolved}
    want = set()
    for note in opened:
        own = [i for i, r in enumerate(rows) if r[0] == note]
        best = {}
        for c in resolved:
            d = min(((V[i].astype(float) - V[c]) ** 2).sum() for i in own)
            entry = (round(d, 6), rows[c][1], d, rows[c][2])
            best[rows[c][0]] = min(best.get(rows[c][0], entry), entry)
        top = sorted((e[0], other, e[3]) for other, e in best.items())[:5]
        want |= {(note, rank, other, d, fix) for rank, (d, other, fix) in enumerate(top, 1)}
    got = {(r.id, r.rank, r.similar_id, round(r.distance, 6), r.resolution_notes)
           for r in propose_resolutions(spark, idx, 8).collect()}
    assert opened and got == want
    assert propose_resolutions(spark, idx.where(F.lit(False)), 8).count() == 0


def test_distant_tiles_are_skipped():
    import pandas as pd
    V = clustered(5 * search.TILE)
    block = search._BlockSearch(V[:search.TILE], 5, "l2", None, ["id"])
    for lo in range(0, len(V), search.TILE):
        block.add(pd.DataFrame({"id": range(lo, lo + search.TILE)}), V[lo:lo + search.TILE])
        block.best()
    assert block.skipped == 4
