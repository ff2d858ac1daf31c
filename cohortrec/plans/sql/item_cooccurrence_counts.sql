SELECT x.item_id AS item_a, y.item_id AS item_b, count(*) AS together, na.c AS count_a, nb.c AS count_b
FROM similarity_baskets x
JOIN similarity_baskets y ON x.order_id = y.order_id AND x.item_id < y.item_id
JOIN (SELECT item_id, count(*) AS c FROM similarity_baskets GROUP BY item_id) na ON na.item_id = x.item_id
JOIN (SELECT item_id, count(*) AS c FROM similarity_baskets GROUP BY item_id) nb ON nb.item_id = y.item_id
GROUP BY x.item_id, y.item_id, na.c, nb.c
