SELECT user_id, item_id, event_epoch, event_type FROM (
  SELECT TRY_CAST(trim(user_id, __WS__) AS BIGINT) AS user_id,
         coalesce(package_id, 0) AS item_id,
         CAST(epoch_us("timestamp") // 1000000 AS BIGINT) AS event_epoch,
         CASE feed WHEN 'cart_add' THEN 'add-to-cart' WHEN 'category_quick_add' THEN 'add-to-cart'
                   WHEN 'item_view' THEN 'View' WHEN 'search_quick_add' THEN 'search' END AS event_type
  FROM feed_events
  WHERE "timestamp" >= TIMESTAMPTZ '2023-01-01 00:00:00+00' AND user_id IS NOT NULL AND user_id <> 'null'
) WHERE user_id IS NOT NULL AND event_type IS NOT NULL
