-- Months from each gold movie's release to 2024-03-31, and its years/months label.
WITH g AS (
  SELECT id, CAST((year(DATE '2024-03-31') - year(release_date)) * 12 + month(DATE '2024-03-31') - month(release_date) AS INTEGER) AS n
  FROM movie_gold
)
SELECT id, n, CAST(CAST(floor(n / 12) AS BIGINT) AS VARCHAR) || '/' || CAST(n % 12 AS VARCHAR) AS label FROM g
