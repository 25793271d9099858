-- Catalogued videos with no stored frame.
SELECT video_id, url
FROM sign_videos v
WHERE NOT EXISTS (SELECT 1 FROM clip_frames f WHERE f.video_id = v.video_id)
