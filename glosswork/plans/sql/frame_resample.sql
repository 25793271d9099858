-- Frames resampled to 16 per second by position.
WITH o AS (
    SELECT video_id, idx, feat,
           CASE WHEN abs(fps - 16) > 0.01 THEN floor(idx * 16 / fps + 0.5)::BIGINT END AS o
    FROM valid_frames
), grid AS (
    SELECT video_id, unnest(range(0, max(o) + 1)) AS k FROM o WHERE o IS NOT NULL GROUP BY video_id
), moved AS (
    SELECT g.video_id, g.k AS idx,
           (SELECT max(o.idx) FROM o WHERE o.video_id = g.video_id AND o.o <= g.k) AS src_idx
    FROM grid g
), plan AS (
    SELECT video_id, idx, idx AS src_idx FROM o WHERE o IS NULL
    UNION ALL
    SELECT video_id, idx::INTEGER, src_idx FROM moved WHERE src_idx IS NOT NULL
)
SELECT p.video_id, p.idx::INTEGER AS idx, p.src_idx::INTEGER AS src_idx, v.feat
FROM plan p JOIN valid_frames v ON v.video_id = p.video_id AND v.idx = p.src_idx
