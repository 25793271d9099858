-- Row-column-channel BGR frames reordered to channel-row-column RGB; grey unchanged.
SELECT video_id, idx,
       CASE WHEN channels = 3 THEN
           list_transform(range(0, height * width * 3),
                          lambda i: feat[(i % (height * width)) * 3 + (2 - i // (height * width)) + 1])
       ELSE feat END AS feat
FROM valid_frames
