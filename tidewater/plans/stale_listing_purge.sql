-- Listings left after removing rows loaded before 2024-03-31 with no call, email or note annotation.
SELECT * FROM home_listings
WHERE NOT coalesce(CAST(timezone('UTC', ingestion_ts) AS DATE) < DATE '2024-03-31'
                   AND coalesce(ALREADY_CALLED, '') = '' AND coalesce(SEND_EMAIL, '') = ''
                   AND coalesce(NOTES, '') = '', false)
