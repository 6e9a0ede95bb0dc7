-- Call-sheet rows with any annotation cell holding text, as the six note columns.
SELECT ListAgentDirectPhone, UnparsedAddress, EXCLUDE_FROM_CALLS, ALREADY_CALLED, SEND_EMAIL, NOTES
FROM call_sheet
WHERE coalesce(EXCLUDE_FROM_CALLS, '') <> '' OR coalesce(ALREADY_CALLED, '') <> ''
   OR coalesce(SEND_EMAIL, '') <> '' OR coalesce(NOTES, '') <> ''
