"""A hashed maximum-entropy language model for scoring texts.

A token is predicted in three steps. A softmax over 32 classes and one over
the 32 leaves of a class take their weights from a hashed table, by features
of the last three tokens: each alone (the farther ones skip what lies
between), the last two together, and none. A leaf is a frequent token, or
the group of all rarer tokens with the same ending; inside a group a token
has its smoothed share of the group's count. Each group keeps room for one
unseen token, so the probabilities add up to one.

Counts cover every training text. The weights are trained where the texts
lie: each task takes gradient steps over its share from common weights, and
the changes are averaged. Texts are read once: they travel as compressed chunks
of places in the chunk's own short vocabulary, and only that vocabulary is
shuffled for counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragloom.llm.words import BLOCK_BYTES, mix, text_blocks, words_of
from ragloom.session import materialize, ship_package

CLASSES = LEAVES_PER_CLASS = 32
LEAVES = CLASSES * LEAVES_PER_CLASS
GROUPS = 96  # leaves that stand for groups of rarer tokens
ROWS = 1 << 16  # rows of the hashed weight table
CHUNK_BYTES = 4 << 20
ROUNDS = 2  # each takes gradients at its own share of the positions, together at all
END = np.uint64(0x5EED)  # the hash that stands for the end of a text
SMOOTH = 0.1
RUN = 64  # rows of one key added up one after the other
COUNT_BITS = 40
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Tokens:
    """Hashes of all tokens of a block of texts, an end after each text, with
    the ending group of each token and the number of its text."""

    def __init__(self, texts: list[str | None]):
        parts, lo, size = [], 0, 0
        for i, text in enumerate(texts):  # hashing takes 20 bytes per byte of text, so in small parts
            size += len(text or "")
            if size > BLOCK_BYTES or i + 1 == len(texts):
                parts.append(self._hashed(texts[lo:i + 1]))
                lo, size = i + 1, 0
        hashes, groups, counts = zip(*parts) if parts else ([np.zeros(0, np.uint64)], [np.zeros(0, int)], [np.zeros(0, int)])
        self.hashes, self.groups = np.concatenate(hashes), np.concatenate(groups)
        self.first = np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int64)
        self.text_of = np.repeat(np.arange(len(texts)), np.diff(self.first))

    @staticmethod
    def _hashed(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(hashes, groups) of the tokens, and how many each text has."""
        words = words_of(texts)
        last = words.data[words.ends - 1].astype(np.uint64)
        before = words.data[np.maximum(words.ends - 2, words.starts)].astype(np.uint64)
        at = np.arange(len(words.hashes)) + words.text_of
        hashes = np.full(len(at) + len(texts), END)
        hashes[at] = words.hashes
        groups = np.zeros(len(hashes), np.int64)
        groups[at] = (mix(last * np.uint64(256) + before) % np.uint64(GROUPS)).astype(np.int64)
        return hashes, groups, words.counts + 1


def _pack(places: np.ndarray) -> bytes:
    return zstandard.compress(places.astype(np.uint32).tobytes(), 1)


def _unpack(blob: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(blob), np.uint32)


def _chunks(docs: DataFrame) -> DataFrame:
    """Texts in compressed chunks, each with its distinct tokens, their counts in
    training texts and their groups, for columns id, text and held_out."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in text_blocks(batches, "text", CHUNK_BYTES):
            texts, held = batch.column("text").to_pylist(), batch.column("held_out")
            tokens = Tokens(texts)
            seen, at, inverse = np.unique(tokens.hashes, return_index=True, return_inverse=True)
            learn = ~held.to_numpy(zero_copy_only=False)[tokens.text_of]
            counts = np.bincount(inverse[learn], minlength=len(seen))
            one = lambda values, kind: pa.array([values], pa.list_(kind))
            yield pa.RecordBatch.from_arrays([
                pa.array([chunk], pa.int64()), one(batch.column("id").to_pylist(), batch.column("id").type),
                one(held.to_pylist(), pa.bool_()), one(np.diff(tokens.first), pa.int32()),
                pa.array([_pack(inverse)], pa.binary()),
                one(seen.view(np.int64), pa.int64()), one(counts, pa.int32()),
                one(tokens.groups[at], pa.int8())],
                ["chunk", "ids", "held", "sizes", "places", "tokens", "counts", "groups"])
            chunk += 1
        pa.default_memory_pool().release_unused()  # the worker lives on beside later stages

    return docs.mapInArrow(run, f"chunk long, ids array<{docs.schema['id'].dataType.simpleString()}>,"
                                " held array<boolean>, sizes array<int>, places binary, tokens array<long>,"
                                " counts array<int>, groups array<tinyint>")


class Model:
    """What scoring needs besides a chunk's own counts; its size is fixed."""

    def __init__(self, frequent: list[tuple[int, int]], groups: list[tuple[int, int, int]]):
        """``frequent``: (token, count); ``groups``: (group, count of all its
        tokens, number of them), both over training texts."""
        mass = np.zeros(LEAVES)
        self.room = np.full(GROUPS, SMOOTH)
        self.tokens = np.array(sorted(t for t, _ in frequent), np.int64)
        counts = dict(frequent)
        mass[GROUPS:GROUPS + len(counts)] = [counts[t] for t in self.tokens.tolist()]
        for group, count, kinds in groups:
            mass[group] = count
            self.room[group] = count + SMOOTH * (kinds + 1)
        # Leaves of similar frequency share a class.
        self.leaf = np.empty(LEAVES, np.int64)
        self.leaf[np.argsort(-mass, kind="stable")] = np.arange(LEAVES)
        # The feature without history starts from the counts, so training only
        # has to learn what history adds.
        share = np.empty(LEAVES)
        share[self.leaf] = mass + 1
        share = share.reshape(CLASSES, LEAVES_PER_CLASS)
        self.weights = np.zeros((ROWS, LEAVES_PER_CLASS), np.float32)
        rows = _rows(np.zeros(CLASSES + 1, np.uint64), np.arange(CLASSES + 1))
        self.weights[rows] = np.log(np.vstack([share.sum(1), share]))

    def leaves(self, tokens: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(leaf, whether it is a group's) of each distinct token."""
        at = np.minimum(np.searchsorted(self.tokens, tokens), max(len(self.tokens) - 1, 0))
        rare = self.tokens[at] != tokens if len(self.tokens) else np.ones(len(tokens), bool)
        return self.leaf[np.where(rare, groups, GROUPS + at)], rare


def _begins(sizes: np.ndarray) -> np.ndarray:
    """Where texts of these sizes begin when laid end to end, and the end of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _history(leaves: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Features of the tokens before each position, as numbers to be hashed."""
    past = np.full((3, len(leaves)), LEAVES)
    for k in range(3):
        past[k, k + 1:] = leaves[:-k - 1]
        for early in range(k + 1):  # positions whose k-th last token would lie in the text before
            at = first[:-1] + early
            past[k, at[at < first[1:]]] = LEAVES
    a, b, c = past
    features = np.zeros((5, len(leaves)), np.uint64)
    features[1:] = 1 + a, 2000 + b, 4000 + c, 10_000 + a * 1100 + b
    return features


def _rows(features: np.ndarray, classes: np.ndarray | int) -> np.ndarray:
    """The weight rows of features when choosing a class (0) or within class - 1."""
    keys = features * np.uint64(64) + np.asarray(classes, np.uint64)
    return ((keys * _STEP) >> np.uint64(48)).astype(np.int64) & (ROWS - 1)


def _softmax(weights: np.ndarray, rows: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(log probability of the target, all probabilities) at each position."""
    score = weights.take(rows[0], axis=0)
    for r in rows[1:]:
        score += weights.take(r, axis=0)
    score -= score.max(1, keepdims=True)
    chosen = score[np.arange(len(target)), target]
    np.exp(score, out=score)
    total = score.sum(1, keepdims=True)
    score /= total
    return chosen - np.log(total[:, 0]), score


def _add_up(keys: np.ndarray, values: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(distinct keys, sums): for each key the sum of its rows ``values[at]``.

    The first rows of all keys are added at once, then the second ones, and so
    on. A frequent key takes part as several, whose sums are added up again.
    """
    order = np.argsort(keys.astype(np.uint16), kind="stable")  # numbers this short are sorted by their digits
    keys, at = keys[order], at[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    rank = np.arange(len(keys)) - np.repeat(first, np.diff(first, append=len(keys)))
    begin = np.flatnonzero(rank % RUN == 0)
    size = np.diff(begin, append=len(keys))
    begin = begin[np.argsort((RUN - size).astype(np.uint8), kind="stable")]
    total = values.take(at[begin], axis=0)
    longer = len(begin) - np.cumsum(np.bincount(size))  # how many have more than k rows
    for k in range(1, len(longer) - 1):
        total[:longer[k]] += values.take(at[begin[:longer[k]] + k], axis=0)
    if len(begin) == len(first):
        return keys[begin], total
    return _add_up(keys[begin], total, np.arange(len(begin)))


def _learn(weights: np.ndarray, squares: np.ndarray, rows: np.ndarray, target: np.ndarray, rate: float) -> None:
    """One gradient step on a batch; ``squares`` sums squared gradients per weight."""
    _, slope = _softmax(weights, rows, target)
    slope[np.arange(len(target)), target] -= 1
    touched, total = _add_up(rows.ravel(), slope.astype(np.float64), np.tile(np.arange(len(target)), len(rows)))
    total = total.astype(np.float32)  # added up in double, so that the order of the rows does not matter
    scale = squares.take(touched, axis=0)
    scale += total * total
    squares[touched] = scale
    scale += 1
    total /= np.sqrt(scale, out=scale)
    total *= rate
    weights[touched] = weights.take(touched, axis=0) - total


def _train_round(chunks: DataFrame, model: Model, turn: int) -> None:
    """Let every task improve the weights on its texts, and average the changes."""
    shared = chunks.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        weights, squares = model.weights.copy(), np.zeros_like(model.weights)
        for batch in batches:
            for i in range(batch.num_rows):
                column = lambda name: batch.column(name)[i].values.to_numpy(zero_copy_only=False)
                sizes, learn = column("sizes"), ~column("held")
                places = _unpack(batch.column("places")[i].as_py())[np.repeat(learn, sizes)]
                leaves = model.leaves(column("tokens"), column("groups"))[0][places]
                features = _history(leaves, _begins(sizes[learn]))[:, turn::ROUNDS]
                target = leaves[turn::ROUNDS]
                for lo in range(0, len(target), 4096):
                    part, goal = features[:, lo:lo + 4096], target[lo:lo + 4096]
                    group, member = np.divmod(goal, LEAVES_PER_CLASS)
                    _learn(weights, squares, _rows(part, 0), group, 0.2)
                    _learn(weights, squares, _rows(part, group + 1), member, 0.2)
        seen = squares.any(1)
        yield pa.RecordBatch.from_arrays([
            pa.array([(weights - model.weights).astype(np.float16).tobytes()]),
            pa.array([seen.astype(np.float32).tobytes()])], ["change", "seen"])

    def parts(row) -> tuple[np.ndarray, np.ndarray]:
        change = np.frombuffer(row.change, np.float16).astype(np.float32)
        return change.reshape(ROWS, -1), np.frombuffer(row.seen, np.float32)

    # A task reads several files' worth of chunks, so that few weight tables travel.
    texts = chunks.select("places", "sizes", "held", "tokens", "groups")
    tasks = max(chunks.sparkSession.sparkContext.defaultParallelism, texts.rdd.getNumPartitions() // 4)
    found = texts.coalesce(tasks).mapInArrow(run, "change binary, seen binary").rdd.map(parts)
    if found.getNumPartitions():
        zero = (np.zeros_like(model.weights), np.zeros(ROWS, np.float32))
        add = lambda x, y: (x[0] + y[0], x[1] + y[1])
        change, seen = found.treeAggregate(zero, add, add, depth=2)
        model.weights = model.weights + change / np.maximum(seen, 1)[:, None]
    shared.unpersist()


def _score(chunks: DataFrame, model: Model, total: int, kinds: int) -> DataFrame:
    shared = chunks.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                column = lambda name: row[name].values.to_numpy(zero_copy_only=False)
                seen, groups, first = column("tokens"), column("groups"), _begins(column("sizes"))
                inverse = _unpack(row["places"].as_py())
                counts = np.bincount(inverse[np.repeat(~column("held"), column("sizes"))], minlength=len(seen))
                if row["elsewhere"].is_valid:
                    packed = row["elsewhere"].values.to_numpy()
                    counts[packed >> COUNT_BITS] = packed & ((1 << COUNT_BITS) - 1)
                leaves, rare = model.leaves(seen, groups)
                inner = np.where(rare, np.log((counts + SMOOTH) / model.room[groups]), 0.0)
                leaf = leaves[inverse]
                group, member = np.divmod(leaf, LEAVES_PER_CLASS)
                features, score = _history(leaf, first), inner[inverse]
                for lo in range(0, len(leaf), 4096):
                    s = slice(lo, lo + 4096)
                    score[s] += _softmax(model.weights, _rows(features[:, s], 0), group[s])[0]
                    score[s] += _softmax(model.weights, _rows(features[:, s], group[s] + 1), member[s])[0]
                base = np.log10((counts + SMOOTH) / (total + SMOOTH * (kinds + 1)))[inverse]
                add = lambda x: np.add.reduceat(x, first[:-1])
                yield pa.RecordBatch.from_arrays([
                    row["ids"].values, row["held"].values, pa.array(np.diff(first)),
                    pa.array(add((counts > 0)[inverse].astype(np.int64))), pa.array(add(base)),
                    pa.array(add(score) / np.log(10))],
                    ["id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    kind = chunks.schema["ids"].dataType.elementType.simpleString()
    return chunks.mapInArrow(run, f"id {kind}, held_out boolean, n_tokens long, n_known long,"
                                  " base_score double, score double")


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, held_out, n_tokens, n_known, train_tokens,
    base_score and score.

    The model learns from rows where ``held_out`` is not true and scores all.
    Tokens are lower-cased words (A-Z only) and one end per text. ``score`` is
    the model's log10 probability of the text, ``base_score`` that of single
    smoothed token counts, ``n_known`` the tokens seen in training and
    ``train_tokens`` how many there were. Null texts count as empty and have
    one token. Rows that repeat an id are scored each; other columns are
    ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    chunks = materialize(_chunks(docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"))), spark, "chunks")
    entries = chunks.select("chunk", F.explode(F.arrays_zip("tokens", "counts", "groups")).alias("e")) \
        .select("chunk", "e.*")
    counts = materialize(entries.where("counts > 0").groupBy(F.col("tokens").alias("token"))
                         .agg(F.sum("counts").alias("n"), F.first("groups").alias("group")), spark, "counts")
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = [(r.token, r.n) for r in counts.orderBy(F.desc("n"), "token").limit(LEAVES - GROUPS).collect()]
    rare = counts.where(~F.col("token").isin([t for t, _ in frequent])) if frequent else counts
    model = Model(frequent, [(r.group, r.n, r.kinds) for r in rare.groupBy("group").agg(
        F.sum("n").alias("n"), F.count("*").alias("kinds")).collect()])
    for turn in range(ROUNDS):
        _train_round(chunks, model, turn)
    # A chunk knows its own counts. It is sent only those that other chunks add
    # to, each as one number: the token's place in the chunk, then the count.
    place = chunks.select("chunk", "counts", F.posexplode("tokens").alias("at", "token")) \
        .select("chunk", "at", "token", F.element_at("counts", F.col("at") + 1).alias("own"))
    elsewhere = place.join(counts, "token").where("n != own").groupBy("chunk").agg(F.collect_list(
        F.shiftleft(F.col("at").cast("long"), COUNT_BITS).bitwiseOR(F.col("n"))).alias("elsewhere"))
    scored = _score(chunks.select("chunk", "ids", "held", "sizes", "places", "tokens", "groups").join(elsewhere, "chunk", "left"),
                    model, total, kinds)
    return scored.select(F.col("id").alias(id_col), "held_out", "n_tokens", "n_known",
                         F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
