SELECT business_segment, city_name, CAST(rank AS INTEGER) AS rank, item_id, score FROM (
  SELECT c.business_segment, c.city_name, c.item_id, round(s.score, 6) AS score,
         row_number() OVER (PARTITION BY c.business_segment, c.city_name ORDER BY round(s.score, 6) DESC, c.item_id) AS rank
  FROM cohort_candidates c JOIN cold_start_scores s ON c.item_id = s.item_id
) WHERE rank <= 10
