SELECT user_id, item_id, event_epoch, event_type, business_segment, city_name, district_name, rating,
       rating * exp(-1e-9 * event_epoch) AS decayed_rating
FROM (
  SELECT user_id, item_id, event_epoch, event_type, business_segment, city_name, district_name,
         CAST(CASE event_type WHEN 'purchase' THEN 5 WHEN 'add-to-cart' THEN 4 WHEN 'view' THEN 3 WHEN 'search' THEN 2 END AS DOUBLE) AS rating
  FROM (
    SELECT user_id, item_id, event_epoch,
           lower(trim(event_type, __WS__)) AS event_type,
           lower(trim(__ALIAS(business_segment)__, __WS__)) AS business_segment,
           lower(trim(city_name, __WS__)) AS city_name,
           lower(trim(district_name, __WS__)) AS district_name
    FROM extract_interactions
    WHERE (business_segment IS NULL OR business_segment NOT IN ('Internal QA Accounts', 'Demo Van'))
      AND business_segment IS NOT NULL AND city_name IS NOT NULL
      AND city_name NOT IN ('Northport', 'Riverton', 'Eastvale')
  )
)
WHERE user_id NOT IN (SELECT user_id FROM holdout_users)
