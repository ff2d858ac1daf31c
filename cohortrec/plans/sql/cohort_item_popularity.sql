SELECT business_segment, city_name, item_id, count(*) AS ratings, count(DISTINCT user_id) AS buyers,
       avg(rating) AS mean_rating, count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM prepare_ratings WHERE rating IS NOT NULL
GROUP BY business_segment, city_name, item_id
