-- Frames divided by 255 when their maximum exceeds 1.
SELECT video_id, idx,
       CASE WHEN list_max(feat) > 1 THEN list_transform(feat, lambda x: (x / 255)::FLOAT) ELSE feat END AS feat
FROM valid_frames
