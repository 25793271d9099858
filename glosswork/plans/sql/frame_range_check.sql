-- Largest raw value and range after conditional /255 scaling, per video.
WITH per AS (
    SELECT video_id, list_max(feat) AS m, list_min(feat) AS lo FROM valid_frames
), scaled AS (
    SELECT video_id, m,
           CASE WHEN m > 1 THEN (m / 255)::FLOAT ELSE m END AS smax,
           CASE WHEN m > 1 THEN (lo / 255)::FLOAT ELSE lo END AS smin
    FROM per
)
SELECT video_id, max(m)::DOUBLE AS raw_max, max(smax)::DOUBLE AS scaled_max,
       max(smax) <= 1 AND min(smin) >= 0 AS in_range
FROM scaled GROUP BY video_id
