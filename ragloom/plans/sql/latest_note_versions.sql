-- The current version of each note: greatest ingested_at, ties to the
-- smallest remaining columns (nulls first), exact repeats collapsed.
SELECT DISTINCT id, investigation_notes, resolution_notes, asset_tag, site_code,
       work_order, logged_at, ingested_at
FROM (SELECT *, row_number() OVER (
             PARTITION BY id ORDER BY ingested_at DESC,
             investigation_notes ASC NULLS FIRST, resolution_notes ASC NULLS FIRST,
             asset_tag ASC NULLS FIRST, site_code ASC NULLS FIRST,
             work_order ASC NULLS FIRST, logged_at ASC NULLS FIRST) AS rn
      FROM fault_notes)
WHERE rn = 1
