-- Channel-major RGB frame (grey repeated to three channels), each value (x - 0.5) / 1.
SELECT video_id, idx,
       list_transform(range(0, 3 * height * width), lambda i:
           ((feat[(CASE WHEN channels = 3
                        THEN (i % (height * width)) * 3 + 2 - i // (height * width)
                        ELSE i % (height * width) END) + 1] - 0.5) / 1.0)::FLOAT) AS feat
FROM valid_frames
