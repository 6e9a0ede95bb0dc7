-- Every record of every page's counted successful landing, with its arrival order in the batch.
WITH ok AS (
  SELECT * FROM movie_pages WHERE http_status = 200
  QUALIFY row_number() OVER (PARTITION BY feed, run_date, page ORDER BY fetched_at DESC, fetch_id DESC) = 1
), arr AS (
  SELECT feed, run_date, page, CAST(json_extract(body, '$.results') AS JSON[]) AS elems
  FROM ok WHERE json_valid(body) AND json_type(body, '$.results') = 'ARRAY'
), recs AS (
  SELECT feed, run_date, page, CAST(i - 1 AS INTEGER) AS pos, CAST(elems[i] AS VARCHAR) AS record
  FROM arr, range(1, len(elems) + 1) AS t(i)
)
SELECT feed, run_date, CAST(row_number() OVER (PARTITION BY feed, run_date ORDER BY page, pos) - 1 AS BIGINT) AS seq,
       page, pos, record
FROM recs
