-- Valid listing records of every counted landing, typed by the 13-field listing contract.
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
), objects AS (
  SELECT * FROM recs WHERE json_type(record) = 'OBJECT'
)
SELECT page_url, pos,
       json_extract_string(record, '$."CoListAgentDirectPhone"') AS CoListAgentDirectPhone,
       json_extract_string(record, '$."CoListAgentFullName"') AS CoListAgentFullName,
       json_extract_string(record, '$."CoListOfficeName"') AS CoListOfficeName,
       json_extract_string(record, '$."ListAgentDirectPhone"') AS ListAgentDirectPhone,
       CASE json_type(record, '$."MFR_CurrentPrice"') WHEN 'BOOLEAN' THEN CASE WHEN json_extract_string(record, '$."MFR_CurrentPrice"') = 'true' THEN 1.0 ELSE 0.0 END WHEN 'VARCHAR' THEN CAST(trim(json_extract_string(record, '$."MFR_CurrentPrice"')) AS DOUBLE) WHEN 'NULL' THEN NULL ELSE CAST(json_extract(record, '$."MFR_CurrentPrice"') AS DOUBLE) END AS MFR_CurrentPrice,
       json_extract_string(record, '$."ListAgentEmail"') AS ListAgentEmail,
       json_extract_string(record, '$."ListAgentFullName"') AS ListAgentFullName,
       json_extract_string(record, '$."ListOfficeName"') AS ListOfficeName,
       CASE json_type(record, '$."ListPrice"') WHEN 'BOOLEAN' THEN CASE WHEN json_extract_string(record, '$."ListPrice"') = 'true' THEN 1.0 ELSE 0.0 END WHEN 'VARCHAR' THEN CAST(trim(json_extract_string(record, '$."ListPrice"')) AS DOUBLE) WHEN 'NULL' THEN NULL ELSE CAST(json_extract(record, '$."ListPrice"') AS DOUBLE) END AS ListPrice,
       json_extract_string(record, '$."PostalCode"') AS PostalCode,
       CASE WHEN json_extract_string(record, '$.CountyOrParish') = '' THEN '' WHEN json_type(record, '$."CountyOrParish"') = 'VARCHAR' THEN regexp_replace(json_extract_string(record, '$.CountyOrParish'), '^[\s\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g') END AS CountyOrParish,
       json_extract_string(record, '$."UnparsedAddress"') AS UnparsedAddress,
       json_extract_string(record, '$."City"') AS City
FROM objects
WHERE coalesce(json_type(record, '$."CoListAgentDirectPhone"') IN ('VARCHAR', 'NULL'), true)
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
  AND (json_type(record, '$."CountyOrParish"') IS NULL OR (json_type(record, '$."CountyOrParish"') = 'VARCHAR' AND (json_extract_string(record, '$.CountyOrParish') = '' OR regexp_replace(json_extract_string(record, '$.CountyOrParish'), '^[\s\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g') IN ('Seminole', 'Orange'))))
