-- The call sheet as text with NULL cells as ''.
SELECT
  coalesce(CoListAgentDirectPhone, '') AS CoListAgentDirectPhone,
  coalesce(CoListAgentFullName, '') AS CoListAgentFullName,
  coalesce(CoListOfficeName, '') AS CoListOfficeName,
  coalesce(ListAgentDirectPhone, '') AS ListAgentDirectPhone,
  coalesce(MFR_CurrentPrice, '') AS MFR_CurrentPrice,
  coalesce(ListAgentEmail, '') AS ListAgentEmail,
  coalesce(ListAgentFullName, '') AS ListAgentFullName,
  coalesce(ListOfficeName, '') AS ListOfficeName,
  coalesce(ListPrice, '') AS ListPrice,
  coalesce(PostalCode, '') AS PostalCode,
  coalesce(CountyOrParish, '') AS CountyOrParish,
  coalesce(UnparsedAddress, '') AS UnparsedAddress,
  coalesce(City, '') AS City,
  coalesce(EXCLUDE_FROM_CALLS, '') AS EXCLUDE_FROM_CALLS,
  coalesce(ALREADY_CALLED, '') AS ALREADY_CALLED,
  coalesce(SEND_EMAIL, '') AS SEND_EMAIL,
  coalesce(NOTES, '') AS NOTES
FROM call_sheet
