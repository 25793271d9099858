-- Per-frame preparation: channel-major RGB, /255 when the frame's maximum
-- exceeds 1, centre 4 x 4 crop of the 6 x 6 frame, then (x - 0.5) / 1; a
-- grey frame reads its single plane for all three channels.
WITH f AS (
    SELECT video_id, idx, feat, height, width, channels, list_max(feat) > 1 AS scale
    FROM valid_frames
)
SELECT video_id, idx,
       list_transform(range(0, 48), lambda i: (
           (CASE WHEN scale
                 THEN (feat[(CASE WHEN channels = 3
                                  THEN (((i % 16) // 4 + (height - 4) // 2) * width
                                        + i % 4 + (width - 4) // 2) * 3 + 2 - i // 16
                                  ELSE ((i % 16) // 4 + (height - 4) // 2) * width
                                        + i % 4 + (width - 4) // 2 END) + 1] / 255)::FLOAT
                 ELSE feat[(CASE WHEN channels = 3
                                 THEN (((i % 16) // 4 + (height - 4) // 2) * width
                                       + i % 4 + (width - 4) // 2) * 3 + 2 - i // 16
                                 ELSE ((i % 16) // 4 + (height - 4) // 2) * width
                                       + i % 4 + (width - 4) // 2 END) + 1] END
            - 0.5) / 1.0)::FLOAT) AS feat
FROM f
