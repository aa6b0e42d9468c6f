-- Each question's non-null hit texts joined by a blank line.
SELECT query_id,
       coalesce(array_to_string(list_filter(hits, lambda x: x IS NOT NULL), chr(10) || chr(10)), '')
           AS context
FROM @hit_text_lists@
