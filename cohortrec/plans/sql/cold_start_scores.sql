SELECT i.item_id, i.n AS n_ratings,
       least(greatest(g.mu + (i.total - i.n * g.mu) / (10 + i.n), g.lo), g.hi) AS score
FROM (SELECT item_id, count(*) AS n, sum(rating) AS total FROM rating_triples GROUP BY item_id) i,
     (SELECT avg(rating) AS mu, min(rating) AS lo, max(rating) AS hi FROM rating_triples) g
