-- Current notes with the change feed applied: the last change per id wins.
WITH cur AS (
    SELECT id, investigation_notes, resolution_notes
    FROM (SELECT *, row_number() OVER (
                 PARTITION BY id ORDER BY ingested_at DESC,
                 investigation_notes ASC NULLS FIRST, resolution_notes ASC NULLS FIRST,
                 asset_tag ASC NULLS FIRST, site_code ASC NULLS FIRST,
                 work_order ASC NULLS FIRST, logged_at ASC NULLS FIRST) AS rn
          FROM fault_notes)
    WHERE rn = 1),
last AS (
    SELECT id, change_type, investigation_notes, resolution_notes
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY change_seq DESC) AS rn
          FROM note_changes)
    WHERE rn = 1)
SELECT id, investigation_notes, resolution_notes FROM cur
WHERE id NOT IN (SELECT id FROM last)
UNION ALL
SELECT id, investigation_notes, resolution_notes FROM last WHERE change_type <> 'delete'
