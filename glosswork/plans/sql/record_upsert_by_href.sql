-- Latest written clean record per href (ties: larger rec_id).
SELECT href, rec_id, categorie, text, grammar_categorie, video, written_at
FROM clean_records
WHERE href IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY href ORDER BY written_at DESC, rec_id DESC) = 1
