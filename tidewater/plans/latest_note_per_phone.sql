-- Newest note per agent phone, ties to the greatest annotations, then address.
SELECT * FROM listing_notes
QUALIFY row_number() OVER (
  PARTITION BY ListAgentDirectPhone
  ORDER BY ts_job DESC, EXCLUDE_FROM_CALLS DESC NULLS LAST, ALREADY_CALLED DESC NULLS LAST,
           SEND_EMAIL DESC NULLS LAST, NOTES DESC NULLS LAST, UnparsedAddress DESC NULLS LAST) = 1
