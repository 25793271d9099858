-- Every prefix (in code points) of every distinct word, with the tree's counts.
WITH w AS (SELECT DISTINCT value AS word FROM suggest_terms WHERE value IS NOT NULL),
p AS (SELECT word, unnest(range(0, length(word) + 1)) AS d FROM w)
SELECT substring(word, 1, d) AS prefix,
       any_value(d)::INTEGER AS depth,
       bool_or(d = length(word)) AS is_end,
       count(*) AS n_words,
       count(DISTINCT CASE WHEN d < length(word) THEN substring(word, d + 1, 1) END) AS n_children
FROM p
GROUP BY 1
