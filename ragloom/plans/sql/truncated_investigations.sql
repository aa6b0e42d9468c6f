-- Investigation texts cut just after their 500th word token.
SELECT id,
       CASE WHEN len(regexp_extract_all(investigation_notes, '[^\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) <= 500
            THEN investigation_notes
            ELSE regexp_extract(investigation_notes, '^(?:[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[^\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+){500}')
       END AS investigation_truncated
FROM fault_notes
