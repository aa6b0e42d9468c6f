-- First vector of each embedding reply, or the first problem found.
WITH r AS (
    SELECT reply_id, status_code, body,
           body IS NOT NULL AND json_valid(body) AS ok
    FROM endpoint_replies WHERE starts_with(endpoint, 'embed-')),
p AS (
    SELECT reply_id,
           CASE WHEN status_code <> 200 THEN 'http_error'
                WHEN NOT ok THEN 'bad_json'
                WHEN json_type(body, '$.data') IS DISTINCT FROM 'ARRAY'
                     OR json_array_length(body, '$.data') = 0
                     OR json_type(body, '$.data[0].embedding') IS DISTINCT FROM 'ARRAY'
                     THEN 'no_data'
                WHEN json_array_length(body, '$.data[0].embedding') <> 1024 THEN 'wrong_dimension'
           END AS problem,
           body
    FROM r)
SELECT reply_id,
       CASE WHEN problem IS NULL
            THEN CAST(json_extract(body, '$.data[0].embedding') AS FLOAT[]) END AS vector,
       problem
FROM p
