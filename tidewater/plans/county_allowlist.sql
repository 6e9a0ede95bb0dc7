-- The county rule per listing record: raw JSON value, stripped county, and whether it passes.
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
), c AS (
  SELECT page_url, pos, CAST(json_extract(record, '$.CountyOrParish') AS VARCHAR) AS county_raw,
         json_type(record, '$.CountyOrParish') AS kind,
         json_extract_string(record, '$.CountyOrParish') AS text,
         regexp_replace(json_extract_string(record, '$.CountyOrParish'), '^[\s\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g') AS stripped
  FROM recs
)
SELECT page_url, pos, county_raw,
       CASE WHEN kind = 'VARCHAR' AND text = '' THEN ''
            WHEN kind = 'VARCHAR' AND stripped IN ('Seminole', 'Orange') THEN stripped END AS county,
       kind IS NULL OR (kind = 'VARCHAR' AND (text = '' OR stripped IN ('Seminole', 'Orange'))) AS valid
FROM c
