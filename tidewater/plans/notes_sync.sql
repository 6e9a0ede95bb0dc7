-- Listings after the notes sync and the two deletes, as_of 2024-03-31.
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
