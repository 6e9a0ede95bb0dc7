-- Outcome of every requested movie page from its attempts.
WITH a AS (
  SELECT *, row_number() OVER (PARTITION BY feed, run_date, page ORDER BY fetched_at, fetch_id) AS k,
         (http_status IS NULL OR http_status IN (429, 500, 502, 503, 504)) AS transient
  FROM movie_pages
), f AS (
  SELECT *, min(CASE WHEN http_status = 200 THEN k END) OVER (PARTITION BY feed, run_date, page) AS ok_k FROM a
)
SELECT feed, run_date, page, count(*) AS attempts,
       CAST(first(http_status ORDER BY k DESC) AS INTEGER) AS final_status,
       CASE WHEN max(ok_k) IS NOT NULL THEN 'fetched' ELSE 'failed' END AS outcome,
       bool_or(transient AND (ok_k IS NULL OR k < ok_k)) AS retried,
       bool_or(NOT transient AND http_status <> 200) AS fatal
FROM f GROUP BY feed, run_date, page
