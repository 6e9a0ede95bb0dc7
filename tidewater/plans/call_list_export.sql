-- The current call list as the sheet text read back from the export.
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
FROM home_listings
QUALIFY row_number() OVER (
  PARTITION BY UnparsedAddress
  ORDER BY ingestion_ts DESC NULLS LAST, CoListAgentDirectPhone DESC NULLS LAST, CoListAgentFullName DESC NULLS LAST,
           CoListOfficeName DESC NULLS LAST, ListAgentDirectPhone DESC NULLS LAST, MFR_CurrentPrice DESC NULLS LAST,
           ListAgentEmail DESC NULLS LAST, ListAgentFullName DESC NULLS LAST, ListOfficeName DESC NULLS LAST,
           ListPrice DESC NULLS LAST, PostalCode DESC NULLS LAST, CountyOrParish DESC NULLS LAST, City DESC NULLS LAST,
           EXCLUDE_FROM_CALLS DESC NULLS LAST, ALREADY_CALLED DESC NULLS LAST, SEND_EMAIL DESC NULLS LAST,
           NOTES DESC NULLS LAST) = 1)
