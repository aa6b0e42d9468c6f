-- Every notes row as stored, repeated rows kept.
SELECT id, investigation_notes, resolution_notes, asset_tag, site_code, work_order,
       logged_at, ingested_at
FROM fault_notes
