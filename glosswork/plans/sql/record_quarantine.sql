-- Backup lines set aside, with the first reason that applies.
WITH parsed AS (
    SELECT rec_id, file_name, line,
           CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line::JSON END AS j
    FROM sign_records
)
SELECT rec_id, file_name, line,
       CASE WHEN j IS NULL THEN 'unparseable'
            WHEN NOT list_contains(json_keys(j), 'video') THEN 'no_video'
            WHEN json_type(j, '$.video') = 'ARRAY' AND json_array_length(j, '$.video') <> 1
                THEN 'video_list'
       END AS reason
FROM parsed
WHERE reason IS NOT NULL
