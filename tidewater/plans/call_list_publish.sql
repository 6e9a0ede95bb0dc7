-- The call list after the notes sync, as the sheet text read back from the export.
WITH synced AS (
WITH phone_note AS (
  SELECT * FROM listing_notes
  QUALIFY row_number() OVER (
    PARTITION BY ListAgentDirectPhone
    ORDER BY ts_job DESC, EXCLUDE_FROM_CALLS DESC NULLS LAST, ALREADY_CALLED DESC NULLS LAST,
             SEND_EMAIL DESC NULLS LAST, NOTES DESC NULLS LAST, UnparsedAddress DESC NULLS LAST) = 1
), pair_note AS (
  SELECT * FROM listing_notes
  QUALIFY row_number() OVER (
    PARTITION BY ListAgentDirectPhone, UnparsedAddress
    ORDER BY ts_job DESC, EXCLUDE_FROM_CALLS DESC NULLS LAST, ALREADY_CALLED DESC NULLS LAST,
             SEND_EMAIL DESC NULLS LAST, NOTES DESC NULLS LAST) = 1
), merged AS (
  SELECT l.CoListAgentDirectPhone, l.CoListAgentFullName, l.CoListOfficeName, l.ListAgentDirectPhone,
         l.MFR_CurrentPrice, l.ListAgentEmail, l.ListAgentFullName, l.ListOfficeName, l.ListPrice,
         l.PostalCode, l.CountyOrParish, l.UnparsedAddress, l.City, l.ingestion_ts,
         CASE WHEN n.ts_job IS NOT NULL THEN n.EXCLUDE_FROM_CALLS
              WHEN p.ts_job IS NOT NULL THEN p.EXCLUDE_FROM_CALLS
              ELSE l.EXCLUDE_FROM_CALLS END AS EXCLUDE_FROM_CALLS,
         CASE WHEN n.ts_job IS NOT NULL THEN n.ALREADY_CALLED ELSE l.ALREADY_CALLED END AS ALREADY_CALLED,
         CASE WHEN n.ts_job IS NOT NULL THEN n.SEND_EMAIL ELSE l.SEND_EMAIL END AS SEND_EMAIL,
         CASE WHEN n.ts_job IS NOT NULL THEN n.NOTES ELSE l.NOTES END AS NOTES
  FROM home_listings l
  LEFT JOIN phone_note p ON l.ListAgentDirectPhone = p.ListAgentDirectPhone
  LEFT JOIN pair_note n ON l.ListAgentDirectPhone = n.ListAgentDirectPhone AND l.UnparsedAddress = n.UnparsedAddress
)
SELECT * FROM merged
WHERE NOT coalesce(length(EXCLUDE_FROM_CALLS) > 0, false)
  AND NOT coalesce(CAST(timezone('UTC', ingestion_ts) AS DATE) < DATE '2024-03-31'
                   AND coalesce(ALREADY_CALLED, '') = '' AND coalesce(SEND_EMAIL, '') = ''
                   AND coalesce(NOTES, '') = '', false)
), home_listings_now AS (SELECT * FROM synced)
SELECT
  coalesce(CAST(CoListAgentDirectPhone AS VARCHAR), '') AS CoListAgentDirectPhone,
  coalesce(CAST(CoListAgentFullName AS VARCHAR), '') AS CoListAgentFullName,
  coalesce(CAST(CoListOfficeName AS VARCHAR), '') AS CoListOfficeName,
  coalesce(CAST(ListAgentDirectPhone AS VARCHAR), '') AS ListAgentDirectPhone,
  coalesce(CAST(MFR_CurrentPrice AS VARCHAR), '') AS MFR_CurrentPrice,
  coalesce(CAST(ListAgentEmail AS VARCHAR), '') AS ListAgentEmail,
  coalesce(CAST(ListAgentFullName AS VARCHAR), '') AS ListAgentFullName,
  coalesce(CAST(ListOfficeName AS VARCHAR), '') AS ListOfficeName,
  coalesce(CAST(ListPrice AS VARCHAR), '') AS ListPrice,
  coalesce(CAST(PostalCode AS VARCHAR), '') AS PostalCode,
  coalesce(CAST(CountyOrParish AS VARCHAR), '') AS CountyOrParish,
  coalesce(CAST(UnparsedAddress AS VARCHAR), '') AS UnparsedAddress,
  coalesce(CAST(City AS VARCHAR), '') AS City,
  coalesce(CAST(EXCLUDE_FROM_CALLS AS VARCHAR), '') AS EXCLUDE_FROM_CALLS,
  coalesce(CAST(ALREADY_CALLED AS VARCHAR), '') AS ALREADY_CALLED,
  coalesce(CAST(SEND_EMAIL AS VARCHAR), '') AS SEND_EMAIL,
  coalesce(CAST(NOTES AS VARCHAR), '') AS NOTES
FROM (SELECT CoListAgentDirectPhone, CoListAgentFullName, CoListOfficeName, ListAgentDirectPhone, MFR_CurrentPrice,
       ListAgentEmail, ListAgentFullName, ListOfficeName, ListPrice, PostalCode, CountyOrParish, UnparsedAddress,
       City, EXCLUDE_FROM_CALLS, ALREADY_CALLED, SEND_EMAIL, NOTES
FROM home_listings_now
QUALIFY row_number() OVER (
  PARTITION BY UnparsedAddress
  ORDER BY ingestion_ts DESC NULLS LAST, CoListAgentDirectPhone DESC NULLS LAST, CoListAgentFullName DESC NULLS LAST,
           CoListOfficeName DESC NULLS LAST, ListAgentDirectPhone DESC NULLS LAST, MFR_CurrentPrice DESC NULLS LAST,
           ListAgentEmail DESC NULLS LAST, ListAgentFullName DESC NULLS LAST, ListOfficeName DESC NULLS LAST,
           ListPrice DESC NULLS LAST, PostalCode DESC NULLS LAST, CountyOrParish DESC NULLS LAST, City DESC NULLS LAST,
           EXCLUDE_FROM_CALLS DESC NULLS LAST, ALREADY_CALLED DESC NULLS LAST, SEND_EMAIL DESC NULLS LAST,
           NOTES DESC NULLS LAST) = 1)
