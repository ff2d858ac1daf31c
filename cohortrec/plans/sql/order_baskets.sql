SELECT user_id, order_id, business_segment, city_name, CAST(5 AS DOUBLE) AS rating,
       coalesce(list_sort(list(DISTINCT item_id) FILTER (WHERE item_id IS NOT NULL)), CAST([] AS BIGINT[])) AS unique_item_ids
FROM (
  SELECT user_id, order_id, item_id,
         lower(trim(__ALIAS(business_segment)__, __WS__)) AS business_segment,
         lower(trim(city_name, __WS__)) AS city_name
  FROM holdout_order_lines
) WHERE business_segment IS NOT NULL AND city_name IS NOT NULL
GROUP BY user_id, order_id, business_segment, city_name
