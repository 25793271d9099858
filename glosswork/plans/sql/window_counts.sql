-- Resampled frames, 16-frame windows (stride 1) and padding per video.
SELECT video_id, count(*) AS n_frames,
       (ceil((greatest(count(*), 16) - 16) / 1) + 1)::BIGINT AS clips,
       count(*) < 16 AS padded
FROM frame_resample
GROUP BY video_id
