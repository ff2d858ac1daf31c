SELECT b.user_id, b.business_segment, b.city_name,
       CASE WHEN len(b.similar_items) = 0 THEN 0.0
            ELSE len(list_intersect(b.similar_items, l.recommended_items)) / len(b.similar_items) END AS hit_rate_similar_items
FROM basket_similar_items b
JOIN cohort_recommendation_lists l ON b.business_segment = l.business_segment AND b.city_name = l.city_name
