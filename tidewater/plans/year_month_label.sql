-- Year-month label of each gold movie's release date.
SELECT id, release_date, strftime(release_date, '%Y-%m') AS yr_mo FROM movie_gold
