"""Token ids in files that spend only as many bits on an id as the vocabulary needs.

A token table is a Parquet folder with one row per block of whole documents.
A block holds its ids as one bit string of fixed width, so id i starts at bit
i * width: any range is read by slicing bytes and unpacking them in numpy,
without decoding what lies before it. Beside the bits are the block's shard,
the number of ids before it in that shard, and where each document ends.
Shards follow the order of the document ids.
"""

from __future__ import annotations

import itertools
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ragloom.llm.words import text_blocks
from ragloom.session import ship_package

BLOCK_IDS = 1 << 18
KNOWN_WORDS = 1_000_000
WORDS_AT_ONCE = 256
_last: list = [None, None]  # the tokenizer file a worker read last, and its encoder


def pack_ids(ids: np.ndarray, width: int) -> bytes:
    """Ids as consecutive little-endian numbers of ``width`` bits."""
    raw = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if width % 8 == 0:
        return raw[:, :width // 8].tobytes()
    bits = np.unpackbits(raw, axis=1, count=width, bitorder="little")
    return np.packbits(bits, bitorder="little").tobytes()


def unpack_ids(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` (exclusive) of a packed block."""
    n = max(0, stop - start)
    first = start * width // 8
    raw = np.frombuffer(packed, np.uint8)[first:-(-stop * width // 8)]
    out = np.zeros((n, 4), np.uint8)
    if width % 8 == 0:
        out[:, :width // 8] = raw.reshape(n, width // 8)
    else:
        skip = start * width - first * 8
        bits = np.unpackbits(raw, bitorder="little")[skip:skip + n * width].reshape(n, width)
        packed_bits = np.packbits(bits, axis=1, bitorder="little")
        out[:, :packed_bits.shape[1]] = packed_bits
    return out.view("<u4").ravel()


class WordEncoder:
    """Encodes texts, remembering the ids of words where that changes nothing.

    A tokenizer that drops white space, ignores case and always parts letters
    from punctuation encodes a text as its lower-case words one by one, and a
    word like "end." as "end" and ".". Words repeat, so looking them up is
    several times faster than encoding them again. Other tokenizers get whole
    texts.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words: dict[bytes, bytes] = {}
        whole, *parts = self._encode([" Two  words.\tA,\n", "two", "words", ".", "a", ","])
        self.by_word = whole == b"".join(parts) and not self._encode([" "])[0]
        self.comma = np.frombuffer(parts[-1], np.uint32)

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, from texts of many words with commas between them.

        A call for every word would take most of the time. Should a word's ids
        hold that of a comma, the words are encoded one by one.
        """
        out = []
        for lo in range(0, len(words), WORDS_AT_ONCE):
            some = words[lo:lo + WORDS_AT_ONCE]
            ids = np.frombuffer(self._encode([" , ".join(some)])[0], np.uint32)
            at = np.flatnonzero(ids == self.comma[0]) if len(self.comma) == 1 else ()
            if len(at) != len(some) - 1:
                out += self._encode(some)
                continue
            raw, ends = ids.tobytes(), (at * 4).tolist()
            out += [raw[a:b] for a, b in zip([0, *[e + 4 for e in ends]], [*ends, len(raw)])]
        return out

    def _learn(self, new: set[bytes]) -> None:
        """Remember the ids of new words, each from its stem and closing marks."""
        stems = {w: w.rstrip(b".,!?;:") for w in new}
        # Marks after anything but an ASCII letter or digit could join it.
        stems = {w: s if s[-1:].isalnum() else w for w, s in stems.items()}
        parts = {p for w, s in stems.items() for p in (s, w[len(s):])}.difference(self.words)
        known = self.words
        marked = [p for p in parts if b"," in p]
        plain = list(parts.difference(marked))
        known.update(zip(marked, self._encode([p.decode("utf-8") for p in marked])))
        known.update(zip(plain, self._encode_words([p.decode("utf-8") for p in plain])))
        known.update({w: known[s] + known[w[len(s):]] for w, s in stems.items() if len(s) < len(w)})

    def _split(self, text: str | None) -> list[bytes]:
        raw = (text or "").encode("utf-8", "replace")
        low = raw.lower()
        return (raw if any(s in low for s in self.special) else low).split()

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if not self.by_word:
            return self._encode([t or "" for t in texts])
        split = [self._split(t) for t in texts]
        if len(self.words) > KNOWN_WORDS:
            self.words.clear()
        self._learn(set(itertools.chain.from_iterable(split)).difference(self.words))
        return [b"".join(map(self.words.__getitem__, words)) for words in split]


def _encoder(shared) -> WordEncoder:
    if _last[0] is not shared.value:
        _last[:] = shared.value, WordEncoder(shared.value)
    return _last[1]


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the token ids of every document, in ascending id order, to ``path``.

    ``end_id`` follows each document. Null and empty texts have only that.
    Null ids come first; rows that repeat an id all stay, in any order. Other
    columns are ignored. An empty table gives an empty token table. The
    tokenizer file is read on the driver and sent to the workers.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(f.read())
    size = Tokenizer.from_file(tokenizer_file).get_vocab_size(with_added_tokens=True)
    width = max(1, (max(size - 1, end_id)).bit_length())
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard, before = _encoder(shared), TaskContext.get().partitionId(), 0
        names, parts, held = [], [], 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            ends = np.cumsum([len(p) // 4 for p in parts])
            return pa.RecordBatch.from_arrays([
                pa.array([shard], pa.int32()), pa.array([before], pa.int64()), pa.array([width], pa.int32()),
                pa.array([names], pa.list_(kind)), pa.array([ends], pa.list_(pa.int64())),
                pa.array([pack_ids(ids, width)], pa.binary())],
                ["shard", "before", "width", "doc_ids", "ends", "packed"])

        for batch in text_blocks(batches, "text"):
            kind = batch.column("id").type
            for name, ids in zip(batch.column("id").to_pylist(), encode(batch.column("text").to_pylist())):
                names.append(name)
                parts.append(ids + end)
                held += len(parts[-1]) // 4
                if held >= BLOCK_IDS:
                    yield block()
                    before += held
                    names, parts, held = [], [], 0
        if parts:
            yield block()

    kind_sql = docs.schema[id_col].dataType.simpleString()
    docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")) \
        .repartitionByRange("id").sortWithinPartitions("id") \
        .mapInArrow(run, f"shard int, before long, width int, doc_ids array<{kind_sql}>,"
                         " ends array<long>, packed binary").write.parquet(path)


def shard_offsets(tokens: DataFrame) -> DataFrame:
    """(shard, shard_start): how many ids all earlier shards hold.

    There are as many shards as writing tasks, so their sizes fit the driver.
    """
    sizes = tokens.groupBy("shard").agg(F.sum(F.element_at("ends", -1)).alias("n")).orderBy("shard").collect()
    starts = itertools.accumulate((r.n for r in sizes), initial=0)
    return tokens.sparkSession.createDataFrame([(r.shard, s) for r, s in zip(sizes, starts)],
                                               "shard int, shard_start long")


def read_documents(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """One row per document of a token table: id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it and ``ids_crc32`` is
    the checksum of its ids as little-endian unsigned 32-bit integers.
    """
    tokens = spark.read.parquet(path)
    kind = tokens.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.array(row["ends"])
                begins = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(unpack_ids(row["packed"], row["width"], lo, hi).tobytes())
                        for lo, hi in zip(begins.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], batch.column("doc_ids").type.value_type),
                    pa.array(begins + row["before"] + row["shard_start"]),
                    pa.array(ends - begins), pa.array(sums, pa.int64())],
                    ["id", "start", "n_tokens", "ids_crc32"])

    return tokens.join(F.broadcast(shard_offsets(tokens)), "shard").mapInArrow(
        run, f"id {kind}, start long, n_tokens long, ids_crc32 long").withColumnRenamed("id", id_col)
