-- Listings with the exclusion flag of their phone's newest note.
WITH p AS (SELECT * FROM listing_notes
QUALIFY row_number() OVER (
  PARTITION BY ListAgentDirectPhone
  ORDER BY ts_job DESC, EXCLUDE_FROM_CALLS DESC NULLS LAST, ALREADY_CALLED DESC NULLS LAST,
           SEND_EMAIL DESC NULLS LAST, NOTES DESC NULLS LAST, UnparsedAddress DESC NULLS LAST) = 1)
SELECT l.* REPLACE (CASE WHEN p.ts_job IS NOT NULL THEN p.EXCLUDE_FROM_CALLS ELSE l.EXCLUDE_FROM_CALLS END AS EXCLUDE_FROM_CALLS)
FROM home_listings l LEFT JOIN p ON l.ListAgentDirectPhone = p.ListAgentDirectPhone
