-- 16-frame windows, stride 1, of the resampled positions of each video.
WITH per AS (
    SELECT video_id, list(idx ORDER BY idx) AS pos, count(*) AS t
    FROM frame_resample GROUP BY video_id
), clips AS (
    SELECT video_id, pos, t, unnest(range(0, (ceil((greatest(t, 16) - 16) / 1) + 1)::BIGINT)) AS clip
    FROM per
)
SELECT video_id, clip::INTEGER AS clip,
       least(clip * 1, greatest(t, 16) - 16)::INTEGER AS t_beg,
       least(clip * 1, greatest(t, 16) - 16) + 16 / 2 AS t_mid,
       list_transform(range(least(clip * 1, greatest(t, 16) - 16), least(clip * 1, greatest(t, 16) - 16) + 16),
                      lambda r: pos[least(r, t - 1) + 1]) AS frames
FROM clips
