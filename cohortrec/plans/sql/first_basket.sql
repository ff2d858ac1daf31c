SELECT user_id, business_segment, city_name, order_id, unique_item_ids FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, business_segment, city_name ORDER BY order_id) AS rn
  FROM order_baskets
) WHERE rn = 1
