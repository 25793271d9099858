-- Lines that parse as one JSON object, per category and key spelling.
WITH parsed AS (
    SELECT split_part(file_name, '.', 1) AS categorie, json_keys(line::JSON) AS k
    FROM sign_records
    WHERE json_valid(line) AND json_type(line) = 'OBJECT'
)
SELECT categorie,
       CASE WHEN list_contains(k, 'text') OR list_contains(k, 'type') THEN 'text_type'
            WHEN list_contains(k, 'gloss') OR list_contains(k, 'grammar-categorie') THEN 'gloss_grammar'
            ELSE 'none' END AS spelling,
       count(*) AS n
FROM parsed
GROUP BY ALL
