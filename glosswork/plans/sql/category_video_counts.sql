-- Clean records with a video, per category.
SELECT categorie, count(*) AS count
FROM clean_records
WHERE video IS NOT NULL AND video <> 'no-video'
GROUP BY categorie
