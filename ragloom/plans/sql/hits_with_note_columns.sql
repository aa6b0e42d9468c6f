-- Every search hit with the requested note columns of its index row.
SELECT h.query_id, h.rank, h.id, i.investigation_notes, i.resolution_notes
FROM @nearest_chunks_l2@ AS h
JOIN @valid_index_rows@ AS i ON h.id = i.id AND h.chunk_exploded = i.chunk_exploded
