-- Word tokens (maximal runs of non-White_Space characters) of each note.
SELECT id,
       len(regexp_extract_all(investigation_notes, '[^\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))::BIGINT AS investigation_tokens,
       len(regexp_extract_all(resolution_notes, '[^\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))::BIGINT AS resolution_tokens
FROM fault_notes
