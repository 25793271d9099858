-- Clean backup records: one row per line that is one JSON object with a key
-- video whose value is not a list of other than one element.
WITH parsed AS (
    SELECT rec_id, file_name, line, written_at,
           CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line::JSON END AS j
    FROM sign_records
), checked AS (
    SELECT *, json_keys(j) AS k,
           CASE WHEN j IS NULL THEN 'unparseable'
                WHEN NOT list_contains(json_keys(j), 'video') THEN 'no_video'
                WHEN json_type(j, '$.video') = 'ARRAY' AND json_array_length(j, '$.video') <> 1
                    THEN 'video_list'
           END AS reason
    FROM parsed
)
SELECT rec_id,
       split_part(file_name, '.', 1) AS categorie,
       json_extract_string(j, '$.href') AS href,
       CASE WHEN list_contains(k, 'text') THEN json_extract_string(j, '$.text')
            ELSE json_extract_string(j, '$.gloss') END AS text,
       CASE WHEN list_contains(k, 'type') THEN json_extract_string(j, '$.type')
            ELSE json_extract_string(j, '$."grammar-categorie"') END AS grammar_categorie,
       CASE WHEN json_type(j, '$.video') = 'ARRAY' THEN json_extract_string(j, '$.video[0]')
            ELSE json_extract_string(j, '$.video') END AS video,
       written_at
FROM checked
WHERE reason IS NULL
