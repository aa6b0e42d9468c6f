-- The whole investigation note behind each of the five nearest chunks of
-- every question that has text and a vector.
SELECT h.query_id, h.rank, h.id, i.investigation_notes AS page_content, h.distance
FROM @nearest_chunks_l2@ AS h
JOIN @valid_index_rows@ AS i ON h.id = i.id AND h.chunk_exploded = i.chunk_exploded
JOIN asked_questions AS q ON q.query_id = h.query_id
WHERE q.question IS NOT NULL
