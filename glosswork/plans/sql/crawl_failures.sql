-- URLs none of whose fetches succeeded, with the status of the latest fetch.
SELECT url, count(*) AS n_fetches, arg_max(status, (fetched_at, page_id)) AS last_status
FROM site_pages
GROUP BY url
HAVING NOT bool_or(status = 200 AND html IS NOT NULL)
