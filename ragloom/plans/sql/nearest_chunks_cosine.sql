-- Five nearest index rows per question vector by cosine distance.
WITH d AS (SELECT DISTINCT * FROM note_chunks),
k AS (SELECT id, chunk_exploded, count(*) AS n FROM d GROUP BY id, chunk_exploded),
idx AS (
    SELECT d.id, d.chunk_exploded, d.embeddings
    FROM d JOIN k ON d.id = k.id AND d.chunk_exploded = k.chunk_exploded
    WHERE d.embeddings IS NOT NULL AND len(d.embeddings) = 1024
      AND NOT list_bool_and(list_transform(d.embeddings, lambda x: x = 0)) AND k.n = 1),
q AS (SELECT query_id, query_vector FROM asked_questions
      WHERE query_vector IS NOT NULL AND len(query_vector) = 1024
        AND NOT list_bool_and(list_transform(query_vector, lambda x: x = 0))),
parts AS (
    SELECT q.query_id, idx.id, idx.chunk_exploded,
           list_sum(list_transform(range(1, 1025), lambda i:
               q.query_vector[i]::DOUBLE * idx.embeddings[i]::DOUBLE)) AS dot,
           sqrt(list_sum(list_transform(q.query_vector, lambda x: x::DOUBLE * x::DOUBLE))) AS qn,
           sqrt(list_sum(list_transform(idx.embeddings, lambda x: x::DOUBLE * x::DOUBLE))) AS vn
    FROM q CROSS JOIN idx),
ranked AS (
    SELECT query_id, id, chunk_exploded, 1 - dot / (qn * vn) AS distance,
           row_number() OVER (PARTITION BY query_id
                              ORDER BY round(1 - dot / (qn * vn), 6), id, chunk_exploded) AS rank
    FROM parts)
SELECT query_id, rank::INTEGER AS rank, id, chunk_exploded, distance
FROM ranked WHERE rank <= 5
