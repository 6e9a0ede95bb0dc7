-- An existing gold table is left as it is.
SELECT * FROM movie_gold
