-- Pending records of system 'gulfcoast' modified at or after 2024-03-30 00:00 UTC (runs at 2024-03-31 07:00 UTC).
WITH recs AS (
WITH ok AS (
  SELECT * FROM listing_pages WHERE http_status = 200
  QUALIFY row_number() OVER (PARTITION BY page_url ORDER BY fetched_at DESC, body DESC) = 1
), arr AS (
  SELECT page_url, CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date, CAST(json_extract(body, '$.value') AS JSON[]) AS elems
  FROM ok WHERE json_valid(body) AND json_type(body, '$.value') = 'ARRAY'
)
SELECT page_url, fetch_date, CAST(i - 1 AS INTEGER) AS pos, CAST(elems[i] AS VARCHAR) AS record
FROM arr, range(1, len(elems) + 1) AS t(i)
)
SELECT page_url, pos, record FROM recs
WHERE json_type(record, '$.OriginatingSystemName') = 'VARCHAR' AND json_extract_string(record, '$.OriginatingSystemName') = 'gulfcoast'
  AND json_type(record, '$.StandardStatus') = 'VARCHAR' AND json_extract_string(record, '$.StandardStatus') = 'Pending'
  AND json_type(record, '$.ModificationTimestamp') = 'VARCHAR'
  AND regexp_full_match(json_extract_string(record, '$.ModificationTimestamp'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$')
  AND TRY_CAST(json_extract_string(record, '$.ModificationTimestamp') AS TIMESTAMPTZ) >= TIMESTAMPTZ '2024-03-30 00:00:00+00'
