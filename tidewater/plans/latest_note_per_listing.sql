-- Newest note per phone and street address, ties to the greatest annotations.
SELECT * FROM listing_notes
QUALIFY row_number() OVER (
  PARTITION BY ListAgentDirectPhone, UnparsedAddress
  ORDER BY ts_job DESC, EXCLUDE_FROM_CALLS DESC NULLS LAST, ALREADY_CALLED DESC NULLS LAST,
           SEND_EMAIL DESC NULLS LAST, NOTES DESC NULLS LAST) = 1
