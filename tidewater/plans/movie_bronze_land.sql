-- The bronze landing read back: records of the batches whose pages 1..3 all have a successful landing.
WITH ok AS (
  SELECT * FROM movie_pages WHERE http_status = 200
  QUALIFY row_number() OVER (PARTITION BY feed, run_date, page ORDER BY fetched_at DESC, fetch_id DESC) = 1
), complete AS (
  SELECT feed, run_date FROM ok WHERE page BETWEEN 1 AND 3 GROUP BY feed, run_date HAVING count(DISTINCT page) = 3
), arr AS (
  SELECT feed, run_date, page, CAST(json_extract(body, '$.results') AS JSON[]) AS elems
  FROM ok JOIN complete USING (feed, run_date)
  WHERE json_valid(body) AND json_type(body, '$.results') = 'ARRAY'
)
SELECT feed, run_date, page, CAST(i - 1 AS INTEGER) AS pos, CAST(elems[i] AS VARCHAR) AS record
FROM arr, range(1, len(elems) + 1) AS t(i)
