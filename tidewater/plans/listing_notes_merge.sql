-- Listings with all four annotations of their phone-and-address pair's newest note.
WITH n AS (SELECT * FROM listing_notes
QUALIFY row_number() OVER (
  PARTITION BY ListAgentDirectPhone, UnparsedAddress
  ORDER BY ts_job DESC, EXCLUDE_FROM_CALLS DESC NULLS LAST, ALREADY_CALLED DESC NULLS LAST,
           SEND_EMAIL DESC NULLS LAST, NOTES DESC NULLS LAST) = 1)
SELECT l.* REPLACE (
  CASE WHEN n.ts_job IS NOT NULL THEN n.EXCLUDE_FROM_CALLS ELSE l.EXCLUDE_FROM_CALLS END AS EXCLUDE_FROM_CALLS,
  CASE WHEN n.ts_job IS NOT NULL THEN n.ALREADY_CALLED ELSE l.ALREADY_CALLED END AS ALREADY_CALLED,
  CASE WHEN n.ts_job IS NOT NULL THEN n.SEND_EMAIL ELSE l.SEND_EMAIL END AS SEND_EMAIL,
  CASE WHEN n.ts_job IS NOT NULL THEN n.NOTES ELSE l.NOTES END AS NOTES)
FROM home_listings l
LEFT JOIN n ON l.ListAgentDirectPhone = n.ListAgentDirectPhone AND l.UnparsedAddress = n.UnparsedAddress
