-- The change with the highest change_seq per note (replays are copies).
SELECT id, change_seq, change_type, investigation_notes, resolution_notes, changed_at
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY change_seq DESC) AS rn
      FROM note_changes)
WHERE rn = 1
