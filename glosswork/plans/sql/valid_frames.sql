-- Frames fit for use: catalogued video, non-null feat of the stored size;
-- identical copies count once and a position whose copies differ is dropped.
SELECT f.video_id, f.idx, any_value(f.feat) AS feat, any_value(v.fps) AS fps,
       any_value(v.height) AS height, any_value(v.width) AS width, any_value(v.channels) AS channels
FROM clip_frames f JOIN sign_videos v USING (video_id)
WHERE f.feat IS NOT NULL AND len(f.feat) = v.height * v.width * v.channels
GROUP BY f.video_id, f.idx
HAVING count(DISTINCT f.feat) = 1
