-- Centre 4 x 4 crop of each channel of the channel-major RGB frame (grey: one channel).
SELECT video_id, idx,
       list_transform(range(0, channels * 16), lambda i:
           feat[(CASE WHEN channels = 3
                      THEN (((i % 16) // 4 + (height - 4) // 2) * width + i % 4 + (width - 4) // 2) * 3
                           + 2 - i // 16
                      ELSE ((i % 16) // 4 + (height - 4) // 2) * width + i % 4 + (width - 4) // 2
                 END) + 1]) AS feat
FROM valid_frames
