-- Every record of every counted listing landing, stamped with the run time 2024-03-31 07:00 UTC.
WITH ok AS (
  SELECT * FROM listing_pages WHERE http_status = 200
  QUALIFY row_number() OVER (PARTITION BY page_url ORDER BY fetched_at DESC, body DESC) = 1
), arr AS (
  SELECT page_url, CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date, CAST(json_extract(body, '$.value') AS JSON[]) AS elems
  FROM ok WHERE json_valid(body) AND json_type(body, '$.value') = 'ARRAY'
)
SELECT page_url, CAST(i - 1 AS INTEGER) AS pos, TIMESTAMPTZ '2024-03-31 07:00:00+00' AS ingestion_ts
FROM arr, range(1, len(elems) + 1) AS t(i)
