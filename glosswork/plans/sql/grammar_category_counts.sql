-- Repaired ('unknow' -> 'Nombre'), lower-cased, accent-folded grammar categories of video records.
SELECT replace(strip_accents(lower(CASE WHEN grammar_categorie = 'unknow' THEN 'Nombre'
                                        ELSE grammar_categorie END)), 'ß', 'ss') AS grammar_categorie,
       count(*) AS n
FROM clean_records
WHERE video IS NOT NULL AND video <> 'no-video'
GROUP BY 1
