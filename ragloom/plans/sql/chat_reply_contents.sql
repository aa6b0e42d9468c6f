-- First choice's content of each chat reply, or the first problem found.
WITH r AS (
    SELECT reply_id, status_code, body,
           body IS NOT NULL AND json_valid(body) AS ok
    FROM endpoint_replies WHERE starts_with(endpoint, 'chat-')),
p AS (
    SELECT reply_id,
           CASE WHEN status_code <> 200 THEN 'http_error'
                WHEN NOT ok THEN 'bad_json'
                WHEN json_type(body, '$.choices') IS DISTINCT FROM 'ARRAY'
                     OR json_array_length(body, '$.choices') = 0 THEN 'no_choice'
                WHEN json_extract_string(body, '$.choices[0].message.content') IS NULL
                     THEN 'null_content'
           END AS problem,
           CASE WHEN ok THEN json_extract_string(body, '$.choices[0].message.content') END AS content
    FROM r)
SELECT reply_id, CASE WHEN problem IS NULL THEN content END AS content, problem FROM p
