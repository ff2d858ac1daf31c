SELECT user_id, item_id, event_epoch, event_type,
       CAST(CASE event_type WHEN 'purchase' THEN 5 WHEN 'add-to-cart' THEN 4 WHEN 'view' THEN 3 WHEN 'search' THEN 2 END AS DOUBLE) AS rating
FROM (SELECT user_id, item_id, event_epoch, lower(trim(event_type, __WS__)) AS event_type FROM union_interactions)
