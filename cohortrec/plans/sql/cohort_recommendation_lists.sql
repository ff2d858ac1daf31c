SELECT d.business_segment, d.city_name, coalesce(t.items, CAST([] AS BIGINT[])) AS recommended_items
FROM distinct_cohorts d
LEFT JOIN (SELECT business_segment, city_name, list(item_id ORDER BY rank) AS items
           FROM cohort_top_items GROUP BY business_segment, city_name) t
  ON d.business_segment = t.business_segment AND d.city_name = t.city_name
