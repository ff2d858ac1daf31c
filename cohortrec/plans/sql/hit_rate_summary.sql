SELECT count(*) AS rows,
       count(*) FILTER (WHERE hit_rate > 0) AS rows_with_hit,
       count(*) FILTER (WHERE len(recommended_items) = 0) AS rows_with_empty_list,
       avg(hit_rate) AS mean_hit_rate,
       coalesce(sum(len(list_intersect(unique_item_ids, recommended_items))) / nullif(sum(len(unique_item_ids)), 0), 0.0) AS pooled_hit_rate,
       avg(hit_rate_similar_items) AS mean_similar_hit_rate,
       count(*) FILTER (WHERE hit_rate_similar_items > 0) AS rows_with_similar_hit
FROM holdout_report_baseline
