-- Per fetch day: all listing records, those valid under the listing contract, the rejects, and whether the day may append.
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
), flagged AS (
  SELECT fetch_date, (json_type(record) = 'OBJECT' AND coalesce(coalesce(json_type(record, '$."CoListAgentDirectPhone"') IN ('VARCHAR', 'NULL'), true)
    AND coalesce(json_type(record, '$."CoListAgentFullName"') IN ('VARCHAR', 'NULL'), true)
    AND coalesce(json_type(record, '$."CoListOfficeName"') IN ('VARCHAR', 'NULL'), true)
    AND coalesce(json_type(record, '$."ListAgentDirectPhone"') IN ('VARCHAR', 'NULL'), true)
    AND coalesce(json_type(record, '$."ListAgentEmail"') IN ('VARCHAR', 'NULL'), true)
    AND coalesce(json_type(record, '$."ListAgentFullName"') IN ('VARCHAR', 'NULL'), true)
    AND coalesce(json_type(record, '$."ListOfficeName"') IN ('VARCHAR', 'NULL'), true)
    AND coalesce(json_type(record, '$."PostalCode"') IN ('VARCHAR', 'NULL'), true)
    AND coalesce(json_type(record, '$."UnparsedAddress"') IN ('VARCHAR', 'NULL'), true)
    AND coalesce(json_type(record, '$."City"') IN ('VARCHAR', 'NULL'), true)
    AND coalesce(json_type(record, '$."MFR_CurrentPrice"') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') OR (json_type(record, '$."MFR_CurrentPrice"') = 'VARCHAR' AND regexp_full_match(json_extract_string(record, '$."MFR_CurrentPrice"'), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')), true)
    AND coalesce(json_type(record, '$."ListPrice"') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') OR (json_type(record, '$."ListPrice"') = 'VARCHAR' AND regexp_full_match(json_extract_string(record, '$."ListPrice"'), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')), true)
    AND (json_type(record, '$."CountyOrParish"') IS NULL OR (json_type(record, '$."CountyOrParish"') = 'VARCHAR' AND (json_extract_string(record, '$.CountyOrParish') = '' OR regexp_replace(json_extract_string(record, '$.CountyOrParish'), '^[\s\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g') IN ('Seminole', 'Orange')))), false)) AS ok FROM recs
)
SELECT fetch_date, count(*) AS total, count(*) FILTER (WHERE ok) AS valid, count(*) FILTER (WHERE NOT ok) AS invalid,
       count(*) = count(*) FILTER (WHERE ok) + count(*) FILTER (WHERE NOT ok) AND count(*) FILTER (WHERE ok) > 0 AS passed
FROM flagged GROUP BY fetch_date
