-- Per-video integrity report of the stored frames.
WITH stats AS (
    SELECT f.video_id,
           count(*) AS n_rows,
           count(DISTINCT f.idx) AS n_positions,
           max(f.idx) - min(f.idx) + 1 AS span,
           count(*) FILTER (WHERE f.feat IS NULL) AS n_null,
           count(*) FILTER (WHERE v.video_id IS NULL
                            OR (f.feat IS NOT NULL AND len(f.feat) <> v.height * v.width * v.channels))
               AS n_bad_length,
           max(list_max(f.feat)) AS max_value
    FROM clip_frames f LEFT JOIN sign_videos v USING (video_id)
    GROUP BY f.video_id
)
SELECT coalesce(s.video_id, v.video_id) AS video_id,
       coalesce(s.n_rows, 0) AS n_rows,
       coalesce(s.n_positions, 0) AS n_positions,
       coalesce(s.n_rows, 0) - coalesce(s.n_positions, 0) AS n_repeated,
       coalesce(s.span - s.n_positions, 0) AS n_gaps,
       coalesce(s.n_null, 0) AS n_null,
       coalesce(s.n_bad_length, 0) AS n_bad_length,
       s.max_value::FLOAT AS max_value,
       v.video_id IS NOT NULL AS in_catalog,
       v.n_frames IS NULL OR v.n_frames = coalesce(s.n_positions, 0) AS declared_ok
FROM stats s FULL JOIN sign_videos v USING (video_id)
