-- Newest listing row per street address, without the load stamp.
SELECT CoListAgentDirectPhone, CoListAgentFullName, CoListOfficeName, ListAgentDirectPhone, MFR_CurrentPrice,
       ListAgentEmail, ListAgentFullName, ListOfficeName, ListPrice, PostalCode, CountyOrParish, UnparsedAddress,
       City, EXCLUDE_FROM_CALLS, ALREADY_CALLED, SEND_EMAIL, NOTES
FROM home_listings
QUALIFY row_number() OVER (
  PARTITION BY UnparsedAddress
  ORDER BY ingestion_ts DESC NULLS LAST, CoListAgentDirectPhone DESC NULLS LAST, CoListAgentFullName DESC NULLS LAST,
           CoListOfficeName DESC NULLS LAST, ListAgentDirectPhone DESC NULLS LAST, MFR_CurrentPrice DESC NULLS LAST,
           ListAgentEmail DESC NULLS LAST, ListAgentFullName DESC NULLS LAST, ListOfficeName DESC NULLS LAST,
           ListPrice DESC NULLS LAST, PostalCode DESC NULLS LAST, CountyOrParish DESC NULLS LAST, City DESC NULLS LAST,
           EXCLUDE_FROM_CALLS DESC NULLS LAST, ALREADY_CALLED DESC NULLS LAST, SEND_EMAIL DESC NULLS LAST,
           NOTES DESC NULLS LAST) = 1
