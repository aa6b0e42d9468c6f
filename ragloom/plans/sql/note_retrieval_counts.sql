-- Per indexed note: its index rows, hit rows naming it and distinct questions.
WITH i AS (SELECT id, count(*) AS chunks FROM @valid_index_rows@ GROUP BY id),
h AS (SELECT id, count(*) AS hits, count(DISTINCT query_id) AS questions
      FROM @nearest_chunks_l2@ GROUP BY id)
SELECT i.id, i.chunks, coalesce(h.hits, 0)::BIGINT AS hits,
       coalesce(h.questions, 0)::BIGINT AS questions
FROM i LEFT JOIN h ON i.id = h.id
