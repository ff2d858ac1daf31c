SELECT f.user_id, f.business_segment, f.city_name,
       coalesce(list_sort(list(DISTINCT s.similar_item_id) FILTER (WHERE s.similar_item_id IS NOT NULL)), CAST([] AS BIGINT[])) AS similar_items
FROM first_basket f
LEFT JOIN (SELECT user_id, business_segment, city_name, unnest(unique_item_ids) AS item_id FROM first_basket) b
  ON b.user_id = f.user_id AND b.business_segment = f.business_segment AND b.city_name = f.city_name
LEFT JOIN similar_items s ON s.item_id = b.item_id
GROUP BY f.user_id, f.business_segment, f.city_name
