-- Each question's hit investigation texts in rank order.
SELECT query_id, list(investigation_notes ORDER BY rank) AS hits
FROM @hits_with_note_columns@
GROUP BY query_id
