"""DuckDB reference SQL for the :mod:`sightline.queries.pages` queries that need no HTML parser."""

PAGE_EVENTS = """
    SELECT fetch_id, url, fetched_at, CASE
        WHEN status != 200 THEN if(lag(status) OVER in_order = 200, 'vanished', NULL)
        WHEN count(*) FILTER (status = 200) OVER in_order = 1 THEN 'appeared'
        WHEN lag(status) OVER in_order != 200 THEN 'returned'
        WHEN html IS DISTINCT FROM lag(html) OVER in_order THEN 'changed' END AS event
    FROM site_pages WHERE status IN (200, 404, 410)
    WINDOW in_order AS (PARTITION BY url ORDER BY fetched_at, fetch_id)
    QUALIFY event IS NOT NULL"""
