-- Distinct chunk rows that pass every index check (the vector index).
WITH d AS (SELECT DISTINCT * FROM note_chunks),
k AS (SELECT id, chunk_exploded, count(*) AS n FROM d GROUP BY id, chunk_exploded)
SELECT d.id, d.chunk_exploded, d.investigation_notes, d.resolution_notes, d.embeddings
FROM d JOIN k ON d.id = k.id AND d.chunk_exploded = k.chunk_exploded
WHERE d.embeddings IS NOT NULL AND len(d.embeddings) = 1024
  AND NOT list_bool_and(list_transform(d.embeddings, lambda x: x = 0)) AND k.n = 1
