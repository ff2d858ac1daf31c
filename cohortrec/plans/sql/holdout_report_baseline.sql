SELECT h.user_id, h.business_segment, h.city_name, h.recommended_items, h.unique_item_ids, h.hit_rate,
       b.similar_items,
       CASE WHEN len(b.similar_items) = 0 THEN 0.0
            ELSE len(list_intersect(b.similar_items, h.recommended_items)) / len(b.similar_items) END AS hit_rate_similar_items
FROM hit_rate h
JOIN basket_similar_items b ON b.user_id = h.user_id AND b.business_segment = h.business_segment AND b.city_name = h.city_name
