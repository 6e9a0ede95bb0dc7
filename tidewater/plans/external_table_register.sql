-- The registered table returns exactly the files' rows and columns.
SELECT * FROM movie_gold
