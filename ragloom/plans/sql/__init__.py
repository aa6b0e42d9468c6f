"""Reference SQL (DuckDB) for the jobs whose results SQL can state exactly.

Each file computes one job's result over the source tables registered as
views under their names; ``@name@`` inside a file stands for the query of
``name.sql`` as a subquery. Tests run these next to the Spark jobs and
compare the results.
"""

from __future__ import annotations

import os
import re

_DIR = os.path.dirname(os.path.abspath(__file__))

# Job name -> the SQL file that states its result.
QUERIES = {
    "token_count": "note_token_counts",
    "strip_text": "stripped_investigations",
    "truncate_documents": "truncated_investigations",
    "notes_dedupe_latest": "latest_note_versions",
    "change_feed_compact": "last_change_per_note",
    "notes_merge_changes": "merged_notes",
    "file_listing": "dbfs_paths",
    "index_validation_report": "index_rejections",
    "index_from_vectors": "valid_index_rows",
    "search_by_vector": "nearest_chunks_l2",
    "search_by_vector_cosine": "nearest_chunks_cosine",
    "hybrid_search": "chunks_by_meaning_and_words",
    "recurring_faults": "faults_that_came_back",
    "search_columns": "hits_with_note_columns",
    "collect_hits": "hit_text_lists",
    "stuff_context": "stuffed_contexts",
    "best_hit_per_note": "nearest_notes",
    "retrieval_hit_counts": "note_retrieval_counts",
    "retrieve_documents": "whole_notes_of_nearest_chunks",
    "parse_response": "chat_reply_contents",
    "parse_embedding_reply": "embedding_reply_vectors",
    "table_create": "notes_table",
}


def text(file: str, folder: str = _DIR) -> str:
    """SQL of ``file`` (without .sql) with ``@name@`` references expanded."""
    with open(os.path.join(folder, file + ".sql"), encoding="utf-8") as f:
        sql = f.read()
    lines = [ln for ln in sql.splitlines() if not ln.lstrip().startswith("--")]
    sql = "\n".join(lines).strip().rstrip(";")
    return re.sub(r"@(\w+)@", lambda m: "(" + text(m.group(1), folder) + ")", sql)


def load(query: str) -> str:
    """Reference SQL for the job named ``query``."""
    return text(QUERIES[query])
