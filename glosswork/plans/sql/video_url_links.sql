-- Clean video records matched to the decoded videos of their media URL.
SELECT r.rec_id, v.video_id, r.video
FROM clean_records r JOIN sign_videos v ON v.url = r.video
WHERE r.video <> 'no-video'
