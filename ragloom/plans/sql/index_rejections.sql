-- Distinct chunk rows that cannot enter a 1024-dimension index, with the
-- first failing reason.
WITH d AS (SELECT DISTINCT * FROM note_chunks),
k AS (SELECT id, chunk_exploded, count(*) AS n FROM d GROUP BY id, chunk_exploded),
r AS (
    SELECT d.id, d.chunk_exploded,
           CASE WHEN d.embeddings IS NULL THEN 'null_vector'
                WHEN len(d.embeddings) <> 1024 THEN 'wrong_dimension'
                WHEN list_bool_and(list_transform(d.embeddings, lambda x: x = 0)) THEN 'zero_vector'
                WHEN k.n > 1 THEN 'duplicate_key'
           END AS reason
    FROM d JOIN k ON d.id = k.id AND d.chunk_exploded = k.chunk_exploded)
SELECT id, chunk_exploded, reason FROM r WHERE reason IS NOT NULL
