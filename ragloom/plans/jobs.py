"""Ready-to-run jobs over a folder of source tables.

Each job takes a SparkSession and the folder holding the Parquet tables
(fault_notes, note_changes, note_chunks, pdf_files, manual_pages,
asked_questions, serving_requests, endpoint_replies) and returns a
DataFrame. Jobs that build indexes or write tables keep that state in a
fresh folder under the session's shared work folder (``spark.checkpoint.dir``).

Defaults used throughout: word tokens; chunks of at most 500 tokens with
50 tokens of overlap, notes of at most 250 tokens kept whole; k = 5 hits;
a 1024-dimension vector index keyed by (id, chunk_exploded); the offline
hashing embedder and extractive chat model (swap in real models through
the plan functions).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ragloom.functions.chat import (DOCUMENT_TEMPLATE, HISTORY_TEMPLATE, ISSUES_TEMPLATE, MAP_TEMPLATE,
                                    QA_TEMPLATE, REDUCE_TEMPLATE, RESOLUTIONS_TEMPLATE,
                                    CHUNK_SUMMARY_TEMPLATE, ExtractiveChat, SentenceFacts)
from ragloom.functions.embedders import HashingEmbedder
from ragloom.functions.names import TitledNames
from ragloom.functions.text import plain_words, strip_ws, subword_count, truncate_words, word_count
from ragloom.operators import changes, chunking, embedding, generation, index, ivf, keywords, search
from ragloom.plans import notes as notes_plan
from ragloom.plans import pdfs as pdf_plan
from ragloom.plans import answers, facts, histories, pseudonyms, qa, recurrence, resolutions, summaries
from ragloom.session import materialize, new_work_dir
from ragloom.sources import pdf as pdf_src
from ragloom.sources.tables import create_table, fresh_table_name, read_table

DIM = 1024
K = 5
VEC_KEY = ["id", "chunk_exploded"]


def default_embedder() -> HashingEmbedder:
    return HashingEmbedder(DIM)


def default_chat() -> ExtractiveChat:
    return ExtractiveChat()


# ---------------------------------------------------------------- text

def token_count(spark: SparkSession, tables: str, count=word_count) -> DataFrame:
    """Tokens of each note's investigation and resolution text.

    ``count`` is the tokenizer: a function from a text column to its number of
    tokens, by default words.
    """
    n = read_table(spark, tables, "fault_notes")
    return n.select("id", count("investigation_notes").alias("investigation_tokens"),
                    count("resolution_notes").alias("resolution_tokens"))


def subword_token_count(spark: SparkSession, tables: str, model_file: str | None = None) -> DataFrame:
    """Subword tokens of each note's texts, a start token included, as the
    embedding model's own tokenizer counts them.

    ``model_file`` is a sentencepiece model; by default piece_bpe_32k.model in
    the folder that TOKENIZER_DIR names.
    """
    return token_count(spark, tables, subword_count(spark, _model_file(model_file)))


def strip_text(spark: SparkSession, tables: str) -> DataFrame:
    """Investigation texts without outer Unicode white space."""
    n = read_table(spark, tables, "fault_notes")
    return n.select("id", strip_ws("investigation_notes").alias("investigation_stripped"))


def truncate_documents(spark: SparkSession, tables: str, max_tokens: int = 500) -> DataFrame:
    """Investigation texts cut after their 500th token."""
    n = read_table(spark, tables, "fault_notes")
    return n.select("id", truncate_words("investigation_notes", max_tokens)
                    .alias("investigation_truncated"))


def notes_dedupe_latest(spark: SparkSession, tables: str) -> DataFrame:
    """The current version of each note."""
    return changes.notes_latest(read_table(spark, tables, "fault_notes"))


def _current_notes(spark, tables) -> DataFrame:
    return notes_dedupe_latest(spark, tables).select(
        "id", "investigation_notes", "resolution_notes")


def notes_without_names(spark: SparkSession, tables: str, finder=None, names_folder: str | None = None) -> DataFrame:
    """Current notes with the names of people replaced by stable pseudonyms.

    ``finder`` finds names in a text (see ``functions.names``). Names and their
    pseudonyms are kept in ``names_folder``, where later runs look them up.
    """
    notes = materialize(_current_notes(spark, tables), spark, "current-notes")
    return pseudonyms.notes_without_names(
        spark, notes, ["investigation_notes", "resolution_notes"], finder or TitledNames(),
        new_work_dir(spark, "notes-without-names"), names_folder or new_work_dir(spark, "names"))


def recursive_split(spark: SparkSession, tables: str) -> DataFrame:
    """Every current investigation text split into token-bounded chunks."""
    return chunking.split_rows(_current_notes(spark, tables), "id", "investigation_notes")


def chunk_notes(spark: SparkSession, tables: str) -> DataFrame:
    """Chunks of current notes: short texts whole, long ones split."""
    rows = chunking.explode_chunks(_current_notes(spark, tables), "investigation_notes",
                                   keep=["id"])
    return rows.select("id", "chunk_no", "chunk_exploded")


def explode_chunks(spark: SparkSession, tables: str) -> DataFrame:
    """One row per chunk carrying its note's columns."""
    return chunking.explode_chunks(
        _current_notes(spark, tables), "investigation_notes",
        keep=["id", "investigation_notes", "resolution_notes"]) \
        .select("id", "investigation_notes", "resolution_notes", "chunk_no", "chunk_exploded")


def chunk_size_report(spark: SparkSession, tables: str) -> DataFrame:
    """How each current note's investigation text was chunked: its tokens,
    whether it was split, its chunk count and smallest and largest chunk."""
    return chunking.chunk_size_report(_current_notes(spark, tables), "id",
                                      "investigation_notes")


def chunk_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Stable chunk keys derived from (id, chunk_no)."""
    rows = chunking.explode_chunks(_current_notes(spark, tables), "investigation_notes",
                                   keep=["id"])
    return rows.select("id", "chunk_no", chunking.chunk_id("id", "chunk_no").alias("chunk_id"))


def notes_chunk_write(spark: SparkSession, tables: str) -> DataFrame:
    """Write the chunk table of the current notes and return it."""
    root = new_work_dir(spark, "notes-chunks")
    return notes_plan.write_chunk_table(
        spark, notes_plan.note_chunks(_current_notes(spark, tables)), root)


def _model_file(model_file: str | None) -> str:
    return model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def notes_chunk_model_tokens(spark: SparkSession, tables: str, model_file: str | None = None,
                             path: str | None = None) -> DataFrame:
    """Write the chunk table with limits in the embedding model's own tokens.

    ``model_file`` is that of ``subword_token_count``; the table at ``path`` is
    replaced (default: a new folder).
    """
    chunker = chunking.subword_chunks(spark, _model_file(model_file))
    return notes_plan.write_chunk_table(spark, notes_plan.note_chunks(_current_notes(spark, tables), chunker),
                                        path or new_work_dir(spark, "notes-model-chunks"))


def chunk_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Manual pages packed into chunks of up to 250 tokens, long pages split."""
    pages = read_table(spark, tables, "manual_pages")
    return chunking.chunk_pages(pages, keep=["file_path", "number_of_pages"])


# ---------------------------------------------------------- embeddings

def embed_text(spark: SparkSession, tables: str) -> DataFrame:
    """A vector for every question, each distinct text embedded once."""
    q = read_table(spark, tables, "asked_questions").select("query_id", "question")
    return embedding.embed_distinct(q, "question", default_embedder()) \
                    .select("query_id", "vector")


def embed_chunks(spark: SparkSession, tables: str) -> DataFrame:
    """A fresh vector for every stored chunk row, payload kept."""
    c = read_table(spark, tables, "note_chunks").select(
        "id", "chunk_exploded", "investigation_notes", "resolution_notes")
    return embedding.embed_distinct(c, "chunk_exploded", default_embedder()) \
                    .select("id", "chunk_exploded", "investigation_notes",
                            "resolution_notes", "vector")


def notes_embed_write(spark: SparkSession, tables: str) -> DataFrame:
    """Chunk and embed the current notes; write the embedded chunk table."""
    root = new_work_dir(spark, "notes-embedded")
    e = default_embedder()
    chunks = notes_plan.write_chunk_table(
        spark, notes_plan.note_chunks(_current_notes(spark, tables)), f"{root}/chunks")
    embedded = embedding.embed_distinct(chunks, "chunk_exploded", e, out_col="embeddings") \
                        .select(*notes_plan.CHUNK_COLS, "embeddings")
    return notes_plan.write_embedded_table(spark, embedded, f"{root}/embedded", e.id)


# ---------------------------------------------------------------- index

def index_validation_report(spark: SparkSession, tables: str) -> DataFrame:
    """Chunk rows that cannot enter a 1024-dimension index, with the reason."""
    c = read_table(spark, tables, "note_chunks")
    return index.validation_report(c, VEC_KEY, "embeddings", DIM)


def build_vector_index(spark: SparkSession, tables: str) -> tuple[DataFrame, str]:
    """The index of stored chunk vectors (valid rows only) and its folder."""
    root = new_work_dir(spark, "vector-index")
    store = index.IndexStore(spark, root)
    good, bad = index.build_from_vectors(read_table(spark, tables, "note_chunks"),
                                         VEC_KEY, "embeddings", DIM)
    v = store.write(good, {"key": VEC_KEY, "vector": "embeddings", "dim": DIM}, quarantine=bad)
    return store.read(v), root


def index_from_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Build the vector index from stored chunk vectors."""
    idx, _ = build_vector_index(spark, tables)
    return idx.select("id", "chunk_exploded", "investigation_notes", "resolution_notes",
                      "embeddings")


def build_text_index(spark: SparkSession, tables: str, embedder=None) -> index.IndexStore:
    """An index of the stored chunks' texts, embedded by its own model."""
    e = embedder or default_embedder()
    store = index.IndexStore(spark, new_work_dir(spark, "text-index"))
    rows, dup = index.build_from_text(read_table(spark, tables, "note_chunks"), VEC_KEY,
                                      "chunk_exploded", e,
                                      payload=["investigation_notes", "resolution_notes"])
    store.write(rows, {"key": VEC_KEY, "vector": "vector", "dim": e.dim,
                       "embedder_id": e.id, "text_column": "chunk_exploded"},
                quarantine=dup)
    return store


def index_from_text(spark: SparkSession, tables: str) -> DataFrame:
    """Build an index whose own model embeds the chunk texts."""
    return build_text_index(spark, tables).read()


def _merged_notes(spark, tables) -> DataFrame:
    return changes.apply_changes(_current_notes(spark, tables),
                                 read_table(spark, tables, "note_changes"))


def notes_merge_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Current notes with the change feed applied; written and read back."""
    return materialize(_merged_notes(spark, tables), spark, "notes-merged")


def change_feed_compact(spark: SparkSession, tables: str) -> DataFrame:
    """The last change per note."""
    return changes.compact_changes(read_table(spark, tables, "note_changes"))


def index_sync(spark: SparkSession, tables: str) -> DataFrame:
    """Build the notes index, then sync it after the change feed applies."""
    store = index.IndexStore(spark, new_work_dir(spark, "notes-index"))
    e = default_embedder()
    notes_plan.sync_notes_index(spark, store, _current_notes(spark, tables), e)
    merged = notes_merge_changes(spark, tables)
    return notes_plan.sync_notes_index(spark, store, merged, e)


def index_create_or_sync(spark: SparkSession, tables: str) -> DataFrame:
    """Run the repeatable create-or-sync job three times: on the current
    notes, after the change feed, and once more unchanged."""
    store = index.IndexStore(spark, new_work_dir(spark, "notes-index"))
    e = default_embedder()
    notes_plan.sync_notes_index(spark, store, _current_notes(spark, tables), e)
    merged = notes_merge_changes(spark, tables)
    notes_plan.sync_notes_index(spark, store, merged, e)
    return notes_plan.sync_notes_index(spark, store, merged, e)


def notes_index_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """From the notes export to a searchable notes index."""
    return notes_plan.refresh_notes_index(spark, read_table(spark, tables, "fault_notes"),
                                          default_embedder(),
                                          new_work_dir(spark, "notes-refresh"))


# --------------------------------------------------------------- search

def _questions(spark, tables) -> DataFrame:
    return read_table(spark, tables, "asked_questions")


def search_by_vector(spark: SparkSession, tables: str, metric: str = "l2") -> DataFrame:
    """Five nearest index rows for every question vector."""
    idx, _ = build_vector_index(spark, tables)
    return search.nearest(spark, idx, _questions(spark, tables), k=K, metric=metric,
                          dim=DIM, key_cols=VEC_KEY, vec="embeddings")


def search_by_vector_cosine(spark: SparkSession, tables: str) -> DataFrame:
    """Nearest rows under cosine distance."""
    return search_by_vector(spark, tables, metric="cosine")


def hybrid_search(spark: SparkSession, tables: str) -> DataFrame:
    """Five best chunks per question by meaning and by keywords together, so
    that asset tags, part names and order numbers in a question count."""
    idx, _ = build_vector_index(spark, tables)
    return keywords.hybrid_search(spark, idx, _questions(spark, tables), k=K, dim=DIM, key_cols=VEC_KEY,
                                  vec="embeddings", text="chunk_exploded")


def search_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Search hits with the requested note columns."""
    idx, _ = build_vector_index(spark, tables)
    hits = search.nearest(spark, idx, _questions(spark, tables), k=K, dim=DIM,
                          key_cols=VEC_KEY, vec="embeddings")
    return search.with_columns(hits, idx, VEC_KEY, ["investigation_notes", "resolution_notes"]) \
                 .select("query_id", "rank", "id", "investigation_notes", "resolution_notes")


def collect_hits(spark: SparkSession, tables: str) -> DataFrame:
    """Each question's hit texts in rank order."""
    return search.collect_column(search_columns(spark, tables), "investigation_notes")


def stuff_context(spark: SparkSession, tables: str) -> DataFrame:
    """Each question's hit texts joined into one context."""
    return collect_hits(spark, tables).select(
        "query_id", generation.stuff_context("hits").alias("context"))


def render_prompt(spark: SparkSession, tables: str, template: str = QA_TEMPLATE) -> DataFrame:
    """A filled prompt for every question, with or without context."""
    q = _questions(spark, tables).select("query_id", "question")
    ctx = stuff_context(spark, tables)
    return q.join(ctx, "query_id", "left").select(
        "query_id", generation.render_template(
            template, {"question": "question", "context": "context"}).alias("prompt"))


def chat_request(spark: SparkSession, tables: str, max_tokens: int | None = None) -> DataFrame:
    """Every prompt wrapped as a chat request."""
    return render_prompt(spark, tables).select(
        "query_id", generation.chat_request("prompt", max_tokens).alias("request"))


def chat_complete(spark: SparkSession, tables: str, model=None) -> DataFrame:
    """The chat model's reply to every request."""
    reqs = materialize(chat_request(spark, tables), spark, "chat-requests")
    return generation.chat_complete(reqs, model or default_chat())


def parse_response(spark: SparkSession, tables: str) -> DataFrame:
    """First choice's text of every chat reply, or why there is none."""
    r = read_table(spark, tables, "endpoint_replies").where(F.col("endpoint").startswith("chat-"))
    content, problem = generation.parse_chat_reply("body", "status_code")
    return r.select("reply_id", content, problem)


def parse_embedding_reply(spark: SparkSession, tables: str) -> DataFrame:
    """First vector of every embedding reply, or why there is none."""
    r = read_table(spark, tables, "endpoint_replies").where(F.col("endpoint").startswith("embed-"))
    vec, problem = generation.parse_embedding_reply("body", "status_code", DIM)
    return r.select("reply_id", vec, problem)


def best_hit_per_note(spark: SparkSession, tables: str) -> DataFrame:
    """Five nearest distinct notes per question, each by its closest chunk."""
    idx, _ = build_vector_index(spark, tables)
    return search.nearest(spark, idx, _questions(spark, tables), k=K, dim=DIM,
                          key_cols=VEC_KEY, vec="embeddings", group_col="id") \
                 .select("query_id", "rank", "id", "chunk_exploded", "distance")


def retrieval_hit_counts(spark: SparkSession, tables: str) -> DataFrame:
    """How often each indexed note is retrieved, and by how many questions."""
    idx, _ = build_vector_index(spark, tables)
    hits = search.nearest(spark, idx, _questions(spark, tables), k=K, dim=DIM,
                          key_cols=VEC_KEY, vec="embeddings")
    per_note = idx.groupBy("id").agg(F.count(F.lit(1)).alias("chunks"))
    got = hits.groupBy("id").agg(F.count(F.lit(1)).alias("hits"),
                                 F.countDistinct("query_id").alias("questions"))
    return per_note.join(got, "id", "left").select(
        "id", "chunks", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
        F.coalesce("questions", F.lit(0)).cast("bigint").alias("questions"))


def search_text_index(spark: SparkSession, store: index.IndexStore, questions: DataFrame,
                      embedders: list) -> DataFrame:
    """Five nearest index rows per question text (query_id, question).

    Questions are embedded by the one of ``embedders`` that made the index.
    """
    e = index.recorded_embedder(store, embedders)
    qv = embedding.embed_distinct(questions.select("query_id", "question"), "question", e, out_col="query_vector")
    return search.nearest(spark, store.read(), materialize(qv, spark, "question-vectors"), k=K, dim=e.dim,
                          key_cols=VEC_KEY, vec="vector")


def search_by_text(spark: SparkSession, tables: str) -> DataFrame:
    """Five nearest chunks per question text, embedded by the index's model."""
    return search_text_index(spark, build_text_index(spark, tables), _questions(spark, tables), [default_embedder()])


def retrieve_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Whole notes behind the five nearest chunks of each question.

    The question vectors are the stored ones, made by the same model as
    the chunk vectors.
    """
    idx, _ = build_vector_index(spark, tables)
    q = _questions(spark, tables).where(F.col("question").isNotNull())
    hits = search.nearest(spark, idx, q, k=K, dim=DIM, key_cols=VEC_KEY, vec="embeddings")
    return search.with_columns(hits, idx, VEC_KEY, ["investigation_notes"]).select(
        "query_id", "rank", "id", F.col("investigation_notes").alias("page_content"),
        "distance")


def ivf_centroids(spark: SparkSession, tables: str, cells: int = ivf.DEFAULT_CELLS) -> DataFrame:
    """K-means cells of the index vectors, stored beside the index."""
    idx, root = build_vector_index(spark, tables)
    cents = ivf.train_centroids(spark, idx, "embeddings", cells=cells)
    cents.write.mode("error").parquet(f"{root}/centroids")
    return spark.read.parquet(f"{root}/centroids")


def _indexed_search(spark, tables, nprobe):
    """Cell-index search of the asked questions; returns the hits, the index,
    its folder and the settings (cells, probe depth)."""
    idx, root = build_vector_index(spark, tables)
    cents = ivf.train_centroids(spark, idx, "embeddings")
    cents.write.mode("error").parquet(f"{root}/centroids")
    cents = spark.read.parquet(f"{root}/centroids")
    mat, sizes = ivf.centroid_matrix(cents)
    by_cell = ivf.store_by_cell(idx, "embeddings", mat, spark, f"{root}/by_cell")
    approx = search.nearest(spark, by_cell, _questions(spark, tables), k=K, dim=DIM,
                            key_cols=VEC_KEY, vec="embeddings", cell_col="cell",
                            probes=ivf.nearest_cells("query_vector", mat, sizes, nprobe, K, spark),
                            cell_sizes=sizes.tolist())
    settings = {"cells": len(sizes), "nprobe": nprobe}
    return approx, idx, root, settings


def _record_recall(spark, root: str, mean_recall, settings: dict) -> None:
    """Write the recall at k and the search settings beside the index."""
    spark.createDataFrame(
        [(None if mean_recall is None else float(mean_recall), settings["nprobe"],
          settings["cells"], K)],
        "mean_recall double, nprobe int, cells int, k int") \
        .coalesce(1).write.mode("error").json(f"{root}/recall")


def recall_at_k(approx: DataFrame, exact: DataFrame) -> DataFrame:
    """Per question: exact hits also found by the approximate search."""
    found = exact.join(approx.select("query_id", *VEC_KEY).withColumn("_f", F.lit(1)),
                       ["query_id", *VEC_KEY], "left")
    return (found.groupBy("query_id")
                 .agg(F.count("_f").cast("int").alias("found"),
                      F.count(F.lit(1)).cast("int").alias("expected"))
                 .withColumn("recall", F.col("found") / F.col("expected")))


def search_indexed(spark: SparkSession, tables: str,
                   nprobe: int = ivf.DEFAULT_NPROBE) -> DataFrame:
    """Approximate top-5 search through the cell index.

    Each question is compared with the rows of its ``nprobe`` nearest cells.
    The recall at 5 over all questions is recorded with the settings beside
    the index.
    """
    approx, idx, root, settings = _indexed_search(spark, tables, nprobe)
    approx = materialize(approx, spark, "indexed-hits")
    exact = search.nearest(spark, idx, _questions(spark, tables), k=K, dim=DIM,
                           key_cols=VEC_KEY, vec="embeddings")
    mean = recall_at_k(approx, exact).agg(F.avg("recall")).first()[0]
    _record_recall(spark, root, mean, settings)
    return approx


def index_recall_at_k(spark: SparkSession, tables: str,
                      nprobe: int = ivf.DEFAULT_NPROBE) -> DataFrame:
    """Recall at 5 of the cell index against exact search, per question."""
    approx, idx, root, settings = _indexed_search(spark, tables, nprobe)
    exact = search.nearest(spark, idx, _questions(spark, tables), k=K, dim=DIM,
                           key_cols=VEC_KEY, vec="embeddings")
    per_q = materialize(recall_at_k(approx, exact), spark, "recall")
    _record_recall(spark, root, per_q.agg(F.avg("recall")).first()[0], settings)
    return per_q


def search_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """At which rank the search finds the note that engineers labelled as the
    answer; hit rate and mean reciprocal rank are recorded beside the index."""
    idx, root = build_vector_index(spark, tables)
    judged = read_table(spark, tables, "judged_questions").where(
        F.col("relevant_id").isNotNull() & (F.size("query_vector") == DIM))
    hits = search.nearest(spark, idx, judged, k=K, dim=DIM, key_cols=VEC_KEY, vec="embeddings",
                          qid="question_id").select(F.col("query_id").alias("question_id"),
                                                    F.col("id").alias("relevant_id"), "rank")
    first = hits.groupBy("question_id", "relevant_id").agg(F.min("rank").cast("int").alias("found_rank"))
    report = materialize(
        judged.select("question_id", "relevant_id").join(first, ["question_id", "relevant_id"], "left")
        .withColumn("reciprocal_rank", F.coalesce(1 / F.col("found_rank"), F.lit(0.0))), spark, "quality")
    report.agg(F.avg(F.col("found_rank").isNotNull().cast("double")).alias("hit_rate"),
               F.avg("reciprocal_rank").alias("mean_reciprocal_rank"), F.lit(K).alias("k")) \
        .coalesce(1).write.mode("error").json(f"{root}/quality")
    return report


def chunk_size_trial(spark: SparkSession, tables: str, sizes: tuple[int, ...] = (250, 500, 1000),
                     embedder=None) -> DataFrame:
    """How well the search finds the notes that answer labelled questions, for
    each chunk size.

    Notes are chunked and embedded anew; overlap and the longest note that stays
    whole keep their proportion to the size.
    """
    e = embedder or default_embedder()
    notes = read_table(spark, tables, "note_chunks").select("id", "investigation_notes").distinct()
    judged = read_table(spark, tables, "judged_questions").select("question_id", "question", "relevant_id").dropna()
    judged = materialize(embedding.embed_distinct(judged, "question", e, out_col="query_vector"), spark, "judged-vectors")
    rows = None
    for size in sizes:
        chunks = chunking.explode_chunks(notes, "investigation_notes", keep=["id"], size=size, overlap=size // 10,
                                         short_tokens=size // 2)
        idx = materialize(embedding.embed_distinct(chunks, "chunk_exploded", e), spark, "trial-chunks")
        hits = search.nearest(spark, idx, judged, k=K, dim=e.dim, key_cols=VEC_KEY, vec="vector", qid="question_id")
        first = hits.groupBy(F.col("query_id").alias("question_id"), F.col("id").alias("relevant_id")) \
            .agg(F.min("rank").alias("found_rank"))
        trial = judged.join(first, ["question_id", "relevant_id"], "left").agg(
            F.lit(size).alias("chunk_size"), F.lit(idx.count()).cast("long").alias("chunks"),
            F.count(F.lit(1)).alias("questions"), F.count("found_rank").alias("found"),
            F.avg(F.coalesce(1 / F.col("found_rank"), F.lit(0.0))).alias("mean_reciprocal_rank"))
        rows = trial if rows is None else rows.union(trial)
    return rows


# ------------------------------------------------------------ answering

def answer_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """How closely each chat model's logged answers agree with reference answers.

    An answer's score is the share of words it has in common with the reference
    (Dice coefficient over word counts); answers without words score 0.
    """
    judged = read_table(spark, tables, "judged_questions") \
        .select("question_id", plain_words("reference_answer").alias("reference")).where(F.size("reference") > 0)
    said = read_table(spark, tables, "answer_log").select("question_id", "endpoint", plain_words("answer").alias("said"))
    times = lambda words, word: F.size(F.filter(words, lambda w: w == word))
    common = F.aggregate(F.array_distinct("said"), F.lit(0), lambda n, w: n + F.least(
        times(F.col("said"), w), times(F.col("reference"), w)))
    score = 2 * common / (F.size("said") + F.size("reference"))
    return said.join(judged, "question_id").groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("answers"), F.countDistinct("question_id").alias("questions"),
        F.avg(score).alias("mean_score"))


def answer_grounding_report(spark: SparkSession, tables: str) -> DataFrame:
    """The share of each logged answer's words that its context contains."""
    words = plain_words
    # A line break between texts keeps words from running across them.
    context = F.array_distinct(words(F.array_join("context", "\n")))
    counted = read_table(spark, tables, "answer_log") \
        .select("answer_id", words("answer").alias("said"), context.alias("known")) \
        .select("answer_id", F.size("said").cast("long").alias("words"),
                F.size(F.filter("said", lambda w: F.array_contains("known", w))).cast("long").alias("grounded"))
    return counted.withColumn("share", F.when(F.col("words") > 0, F.col("grounded") / F.col("words")))


def _qa_output(df: DataFrame, sources: list[str]) -> DataFrame:
    return df.select("query_id", "question", "answer", *sources, "error")


def summarise_issues(spark: SparkSession, tables: str, model=None) -> DataFrame:
    """Similar past issues by vector search, summarised per question."""
    idx, _ = build_vector_index(spark, tables)
    q = _questions(spark, tables)
    hits = search.nearest(spark, idx, q.where(F.col("question").isNotNull()), k=K, dim=DIM,
                          key_cols=VEC_KEY, vec="embeddings")
    hits = search.with_columns(hits, idx, VEC_KEY, ["investigation_notes"])
    out = qa.answer(spark, q, hits, template=ISSUES_TEMPLATE, model=model or default_chat(),
                    context_col="investigation_notes", sources={"source_ids": "id"})
    return materialize(_qa_output(out, ["source_ids"]), spark, "answers")


def answer_from_stored_index(spark: SparkSession, questions: DataFrame, folder: str,
                             model=None) -> DataFrame:
    """Answer questions from the vector index stored in ``folder``.

    Nothing is built, synced or embedded: questions bring their
    ``query_vector``. Without an index there the job fails.
    """
    idx = index.IndexStore(spark, folder).read()
    hits = search.nearest(spark, idx, questions.where(F.col("question").isNotNull()), k=K, dim=DIM,
                          key_cols=VEC_KEY, vec="embeddings")
    hits = search.with_columns(hits, idx, VEC_KEY, ["resolution_notes"])
    out = qa.answer(spark, questions, hits, template=QA_TEMPLATE, model=model or default_chat(),
                    context_col="resolution_notes", sources={"source_ids": "id"})
    return materialize(_qa_output(out, ["source_ids"]), spark, "answers")


def summarise_resolutions(spark: SparkSession, tables: str, model=None) -> DataFrame:
    """Similar past issues by text search; their resolutions summarised."""
    store = build_text_index(spark, tables)
    q = _questions(spark, tables)
    hits = search_text_index(spark, store, q, [default_embedder()])
    hits = search.with_columns(hits, store.read(), VEC_KEY, ["resolution_notes"])
    out = qa.answer(spark, q, hits, template=RESOLUTIONS_TEMPLATE,
                    model=model or default_chat(), context_col="resolution_notes",
                    sources={"source_ids": "id"})
    return materialize(_qa_output(out, ["source_ids"]), spark, "answers")


def notes_answer_index(spark: SparkSession, tables: str, embedder, folder: str | None = None) -> DataFrame:
    """The notes index to answer from: the one stored in ``folder``, as it is,
    or a new one, built there or in a new folder."""
    folder = folder or new_work_dir(spark, "notes-refresh")
    store = index.IndexStore(spark, f"{folder}/index")
    if store.exists():
        index.recorded_embedder(store, [embedder])
        return store.read()
    return notes_plan.refresh_notes_index(spark, read_table(spark, tables, "fault_notes"), embedder, folder)


def note_hits(spark: SparkSession, questions: DataFrame, idx: DataFrame, embedder,
              key: str = "query_id") -> DataFrame:
    """The five nearest note chunks of each question, with their resolutions.

    Questions with the same text are searched once. An id with several rows gets
    the best hits of all of them.
    """
    texts = questions.where(F.col("question").isNotNull()).groupBy("question").agg(F.min(key).alias("_first"))
    qv = materialize(embedding.embed_distinct(texts, "question", embedder, out_col="query_vector"),
                     spark, "question-vectors")
    chunk = ["id", "chunk_exploded", "chunk_no"]
    found = search.nearest(spark, idx, qv, k=K, dim=embedder.dim, qid="_first", key_cols=chunk, vec="vector")
    asked = questions.join(qv.select("question", "_first"), "question").select(F.col(key).alias("query_id"), "_first")
    best = Window.partitionBy("query_id").orderBy(F.round("distance", search.DISTANCE_DECIMALS), *chunk)
    hits = asked.join(found.withColumnRenamed("query_id", "_first"), "_first") \
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= K) \
        .select("query_id", "rank", *chunk, "distance")
    return search.with_columns(hits, idx, ["id", "chunk_no"], ["resolution_notes"])


def answer_from_notes(spark: SparkSession, questions: DataFrame, idx: DataFrame,
                      embedder, model, key: str = "query_id") -> DataFrame:
    """retrieval_qa's chain for any question table (key, question)."""
    hits = note_hits(spark, questions, idx, embedder, key)
    if key != "query_id":
        hits = hits.withColumnRenamed("query_id", key)
    return qa.answer(spark, questions, hits, template=QA_TEMPLATE, model=model,
                     context_col="resolution_notes", sources={"source_ids": "id"}, key=key)


def retrieval_qa(spark: SparkSession, tables: str, model=None, folder: str | None = None,
                 embedder=None) -> DataFrame:
    """Answer every question from similar past notes; answers are written.

    With ``folder``, the notes index stored there is used as it is, and built
    there by the first run.
    """
    e = embedder or default_embedder()
    idx = notes_answer_index(spark, tables, e, folder)
    q = _questions(spark, tables).select("query_id", "question")
    out = answer_from_notes(spark, q, idx, e, model or default_chat())
    return materialize(_qa_output(out, ["source_ids"]), spark, "answers")


def answers_refresh(spark: SparkSession, tables: str, model=None, embedder=None) -> DataFrame:
    """Answer every question, then again after the change feed was applied to
    the notes; only questions with another context are asked anew."""
    e, g, root = embedder or default_embedder(), model or default_chat(), new_work_dir(spark, "kept-answers")
    q = _questions(spark, tables).select("query_id", "question")
    for notes in (_current_notes(spark, tables), notes_merge_changes(spark, tables)):
        out = answers.refresh_answers(spark, q, notes, e, g, root, lambda qs, idx: note_hits(spark, qs, idx, e))
    return out


def fault_facts(spark: SparkSession, tables: str, model=None, folder: str | None = None) -> DataFrame:
    """Every note chunk as records of component, fault and cause.

    Valid replies of earlier runs in ``folder`` are used again.
    """
    folder = folder or new_work_dir(spark, "fault-facts")
    chunks = notes_plan.write_chunk_table(spark, notes_plan.note_chunks(_current_notes(spark, tables)),
                                          f"{folder}/chunks")
    return materialize(facts.extract_facts(spark, chunks, model or SentenceFacts(), f"{folder}/replies"),
                       spark, "fault-facts")


def document_qa(spark: SparkSession, tables: str, model=None) -> DataFrame:
    """Answer questions from the PDF manuals index in at most 200 words."""
    e = default_embedder()
    idx = pdf_plan.refresh_pdf_index(spark, read_table(spark, tables, "pdf_files"), e,
                                     new_work_dir(spark, "pdf-index"))
    q = _questions(spark, tables).select("query_id", "question")
    qv = materialize(embedding.embed_distinct(q, "question", e, out_col="query_vector"),
                     spark, "question-vectors")
    hits = search.nearest(spark, idx, qv, k=K, dim=e.dim,
                          key_cols=["file_path", "chunk_no"], vec="vector")
    hits = search.with_columns(hits, idx, ["file_path", "chunk_no"], ["chunk_exploded"])
    out = qa.answer(spark, q, hits, template=DOCUMENT_TEMPLATE, model=model or default_chat(),
                    context_col="chunk_exploded",
                    sources={"source_files": "file_path", "source_chunks": "chunk_no"})
    return materialize(_qa_output(out, ["source_files", "source_chunks"]), spark, "answers")


def map_reduce_qa(spark: SparkSession, tables: str, model=None) -> DataFrame:
    """Answer from each hit separately, then combine the partial answers."""
    g = model or default_chat()
    hits = materialize(search_columns(spark, tables), spark, "hits")
    q = _questions(spark, tables).select("query_id", "question")
    per_hit = hits.join(q, "query_id").select(
        "query_id", "rank", generation.chat_request(generation.render_template(
            MAP_TEMPLATE, {"question": "question", "context": "investigation_notes"}))
        .alias("request"))
    mapped = materialize(generation.chat_complete(per_hit, g, key=["query_id", "rank"]),
                         spark, "map-replies")
    mapped = mapped.select("query_id", "rank",
                           generation.reply_content("response").alias("partial"), "error")
    lists = qa.hit_lists(mapped, {"partials": "partial", "errors": "error"})
    red = q.join(lists, "query_id", "left").select(
        "query_id", F.coalesce(F.size("partials"), F.lit(0)).cast("int").alias("n_hits"),
        F.array_join(F.filter(F.coalesce("errors", F.array().cast("array<string>")),
                              lambda x: x.isNotNull()), "; ").alias("map_error"),
        generation.chat_request(generation.render_template(REDUCE_TEMPLATE, {
            "question": "question",
            "context": generation.stuff_context(
                F.coalesce("partials", F.array().cast("array<string>")))}))
        .alias("request"))
    red = materialize(red, spark, "reduce-requests")
    replies = materialize(generation.chat_complete(red, g), spark, "reduce-replies")
    return red.join(replies, "query_id").select(
        "query_id", "n_hits", generation.reply_content("response").alias("answer"),
        F.when(F.col("error").isNotNull(), F.col("error"))
         .when(F.col("map_error") != "", F.col("map_error")).alias("error"))


def summarise_chunks(spark: SparkSession, tables: str, model=None) -> DataFrame:
    """Summaries of long note chunks, stored beside the chunk table."""
    root = new_work_dir(spark, "chunk-summaries")
    chunks = notes_plan.write_chunk_table(
        spark, notes_plan.note_chunks(_current_notes(spark, tables)), f"{root}/chunks")
    return summaries.summarise_long_chunks(spark, chunks, model or default_chat(), f"{root}/summaries")


def asset_fault_summaries(spark: SparkSession, tables: str, model=None) -> DataFrame:
    """The fault history of every asset, summarised from all its notes."""
    texts = materialize(histories.asset_histories(notes_dedupe_latest(spark, tables)), spark, "asset-histories")
    notes = texts.groupBy("asset_tag").agg(F.countDistinct("pos.id").alias("notes"))
    found = histories.summarise_groups(spark, texts, "asset_tag", HISTORY_TEMPLATE, model or default_chat())
    return materialize(notes.join(found, "asset_tag").select("asset_tag", "notes", "summary", "error"),
                       spark, "asset-summaries")


def recurring_faults(spark: SparkSession, tables: str) -> DataFrame:
    """Faults that came back on the same asset within 90 days."""
    return recurrence.recurring_faults(spark, notes_dedupe_latest(spark, tables))


def propose_resolutions(spark: SparkSession, tables: str) -> DataFrame:
    """For every note without a resolution, those of the five most similar notes."""
    idx, _ = build_vector_index(spark, tables)
    return resolutions.propose_resolutions(spark, idx, DIM, K)


# ----------------------------------------------------------------- pdfs

def file_listing(spark: SparkSession, tables: str) -> DataFrame:
    """Paths of the dbfs: scheme, prefix removed."""
    return pdf_src.list_scheme(read_table(spark, tables, "pdf_files"), "dbfs:")


def _parsed(spark, tables) -> DataFrame:
    return materialize(pdf_src.parse_files(read_table(spark, tables, "pdf_files")),
                       spark, "parsed-pdfs")


def pdf_page_count(spark: SparkSession, tables: str) -> DataFrame:
    """Pages of every PDF, with an error for unreadable files."""
    return pdf_src.page_counts(_parsed(spark, tables))


def pdf_page_text(spark: SparkSession, tables: str) -> DataFrame:
    """Text of every page of every readable PDF."""
    return pdf_src.page_rows(_parsed(spark, tables))


def pdf_documents(spark: SparkSession, tables: str) -> DataFrame:
    """One row per PDF with pages or an error; written and read back."""
    return materialize(pdf_plan.pdf_documents(read_table(spark, tables, "pdf_files")),
                       spark, "pdf-documents")


def pdf_chunk_write(spark: SparkSession, tables: str) -> DataFrame:
    """The chunk table of the PDF manuals."""
    chunks, _ = pdf_plan.write_pdf_chunks(spark, read_table(spark, tables, "pdf_files"),
                                          new_work_dir(spark, "pdf-chunks"))
    return chunks


def pdf_index_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """The vector index of PDF manual chunks."""
    return pdf_plan.refresh_pdf_index(spark, read_table(spark, tables, "pdf_files"),
                                      default_embedder(), new_work_dir(spark, "pdf-index"))


# --------------------------------------------------------------- tables

def table_create(spark: SparkSession, tables: str, name: str | None = None) -> DataFrame:
    """Save all notes as a new named table and read it back by name."""
    return create_table(read_table(spark, tables, "fault_notes"),
                        name or fresh_table_name(spark, "fault_notes"))


# -------------------------------------------------------------- serving

def answer_requests(spark: SparkSession, tables: str, model=None) -> DataFrame:
    """Score the serving request log: predictions in each request's row order."""
    from ragloom.plans.serving import score_requests
    e, g = default_embedder(), model or default_chat()
    idx = notes_answer_index(spark, tables, e)

    def answer_fn(texts: DataFrame) -> DataFrame:
        return answer_from_notes(spark, texts, idx, e, g, key="qkey")

    out = score_requests(spark, read_table(spark, tables, "serving_requests"), answer_fn)
    return materialize(out, spark, "responses")
