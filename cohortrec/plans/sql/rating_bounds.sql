SELECT count(rating) AS n, avg(rating) AS mu, min(rating) AS min_rating, max(rating) AS max_rating,
       min(decayed_rating) AS min_decayed, max(decayed_rating) AS max_decayed
FROM prepare_ratings
