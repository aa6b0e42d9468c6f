-- Five best index rows per question by two rankings together: nearness of the
-- vectors and BM25 over shared words, up to 100 rows each.
WITH idx AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY id, chunk_exploded) AS r, id, chunk_exploded, embeddings,
           regexp_extract_all(lower(chunk_exploded), '[\p{L}\p{M}\p{N}]+') AS words
    FROM @valid_index_rows@),
near AS (
    SELECT query_id, r, row_number() OVER (PARTITION BY query_id ORDER BY round(distance, 6), r) AS place
    FROM (SELECT query_id, r, list_sum(list_transform(range(1, 1025), lambda i:
                     (query_vector[i]::DOUBLE - embeddings[i]::DOUBLE) ** 2)) AS distance
          FROM asked_questions CROSS JOIN idx WHERE len(query_vector) = 1024)),
held AS (SELECT r, word, count(*) AS f FROM (SELECT r, unnest(words) AS word FROM idx) GROUP BY ALL),
weights AS (SELECT word, ln(1 + ((SELECT count(*) FROM idx) - count(*) + 0.5) / (count(*) + 0.5)) AS weight
            FROM held GROUP BY word),
asked AS (SELECT DISTINCT query_id, unnest(regexp_extract_all(lower(question), '[\p{L}\p{M}\p{N}]+')) AS word
          FROM asked_questions),
worded AS (
    SELECT query_id, r, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, r) AS place
    FROM (SELECT query_id, r, sum(weight * 2.2 * f / (f + 0.3 + 0.9 * len(words)
                                                      / (SELECT avg(len(words)) FROM idx))) AS score
          FROM asked JOIN weights USING (word) JOIN held USING (word) JOIN idx USING (r) GROUP BY ALL)),
fused AS (
    SELECT query_id, r, n.place AS vector_rank, w.place AS keyword_rank,
           coalesce(1 / (60 + n.place), 0) + coalesce(1 / (60 + w.place), 0) AS score
    FROM (FROM near WHERE place <= 100) n FULL JOIN (FROM worded WHERE place <= 100) w USING (query_id, r)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 12) DESC, r) AS rank FROM fused)
SELECT query_id, rank, id, chunk_exploded, vector_rank, keyword_rank, score
FROM ranked JOIN idx USING (r) WHERE rank <= 5
