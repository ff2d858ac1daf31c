SELECT business_segment, city_name, item_id, count(*) AS n,
       sum(rating * exp(-1e-9 * greatest(1711929600 - event_epoch, 0))) AS weighted
FROM prepare_ratings WHERE rating IS NOT NULL
GROUP BY business_segment, city_name, item_id
