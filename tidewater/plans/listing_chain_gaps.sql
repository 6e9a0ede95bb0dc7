-- Next-page links of successful listing landings that were never landed successfully.
WITH ok AS (SELECT * FROM listing_pages WHERE http_status = 200 AND json_valid(body)),
links AS (
  SELECT DISTINCT page_url AS from_url, json_extract_string(body, '$."@odata.nextLink"') AS missing_url
  FROM ok WHERE json_type(body, '$."@odata.nextLink"') = 'VARCHAR'
),
last AS (
  SELECT page_url, CAST(first(http_status ORDER BY fetched_at DESC, http_status DESC) AS INTEGER) AS last_status
  FROM listing_pages GROUP BY page_url
)
SELECT l.from_url, l.missing_url, last.last_status
FROM links l LEFT JOIN last ON last.page_url = l.missing_url
WHERE l.missing_url NOT IN (SELECT page_url FROM listing_pages WHERE http_status = 200)
