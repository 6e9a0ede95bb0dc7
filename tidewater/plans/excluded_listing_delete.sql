-- Listings whose exclusion flag is NULL or empty.
SELECT * FROM home_listings WHERE NOT coalesce(length(EXCLUDE_FROM_CALLS) > 0, false)
