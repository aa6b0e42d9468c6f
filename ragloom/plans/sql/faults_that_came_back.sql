-- Notes with an alike note (half of all distinct words in common) of the same
-- asset in the 90 days before, and the latest such note.
WITH n AS MATERIALIZED (
    SELECT id, asset_tag, logged_at,
           list_distinct(regexp_extract_all(lower(investigation_notes), '[\p{L}\p{M}\p{N}]+')) AS words
    FROM @latest_note_versions@ WHERE asset_tag IS NOT NULL),
pairs AS (
    SELECT a.id, a.asset_tag, b.id AS earlier_id, b.logged_at AS earlier,
           len(list_intersect(a.words, b.words)) AS common,
           common / (len(a.words) + len(b.words) - common) AS similarity,
           epoch_us(a.logged_at) - epoch_us(b.logged_at) AS gap
    FROM n a JOIN n b ON a.asset_tag = b.asset_tag AND b.logged_at < a.logged_at
    WHERE len(a.words) > 0 AND len(b.words) > 0 AND gap <= 90 * 86400000000)
SELECT id, asset_tag, earlier_id, similarity, (gap // 86400000000)::INTEGER AS days
FROM pairs WHERE similarity >= 0.5
QUALIFY row_number() OVER (PARTITION BY id ORDER BY earlier DESC, earlier_id) = 1
