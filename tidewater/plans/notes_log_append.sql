-- The notes log after appending the annotated sheet rows stamped 2024-03-31 06:00 UTC.
SELECT * FROM listing_notes
UNION ALL
SELECT coalesce(ListAgentDirectPhone, ''), coalesce(UnparsedAddress, ''), coalesce(EXCLUDE_FROM_CALLS, ''),
       coalesce(ALREADY_CALLED, ''), coalesce(SEND_EMAIL, ''), coalesce(NOTES, ''), TIMESTAMPTZ '2024-03-31 06:00:00+00'
FROM call_sheet
WHERE coalesce(EXCLUDE_FROM_CALLS, '') <> '' OR coalesce(ALREADY_CALLED, '') <> ''
   OR coalesce(SEND_EMAIL, '') <> '' OR coalesce(NOTES, '') <> ''
