SELECT DISTINCT 'ratings' AS source, user_id FROM prepare_ratings WHERE user_id IN (SELECT user_id FROM holdout_users)
UNION ALL
SELECT DISTINCT 'triples', user_id FROM rating_triples WHERE user_id IN (SELECT user_id FROM holdout_users)
UNION ALL
SELECT DISTINCT 'similarity', o.user_id FROM similarity_baskets b JOIN buyer_orders o ON o.order_id = b.order_id
WHERE o.user_id IN (SELECT user_id FROM holdout_users)
