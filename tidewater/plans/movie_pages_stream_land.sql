-- Every record of every successful movie page attempt, told apart by the attempt's fetch_id.
WITH arr AS (
  SELECT fetch_id, feed, run_date, page, CAST(json_extract(body, '$.results') AS JSON[]) AS elems
  FROM movie_pages WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.results') = 'ARRAY'
)
SELECT fetch_id, feed, run_date, page, CAST(i - 1 AS INTEGER) AS pos, CAST(elems[i] AS VARCHAR) AS record
FROM arr, range(1, len(elems) + 1) AS t(i)
