-- Latest successful fetch per URL (ties: larger page_id).
SELECT url, page_id, fetched_at, html
FROM site_pages
WHERE status = 200 AND html IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
