-- Media URLs decoded into more than one catalogued video.
SELECT url, count(DISTINCT video_id) AS n_videos, list_sort(list(DISTINCT video_id)) AS video_ids
FROM sign_videos
GROUP BY url
HAVING count(DISTINCT video_id) > 1
