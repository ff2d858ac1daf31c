SELECT DISTINCT user_id, item_id, event_epoch, event_type FROM (
  SELECT user_id, item_id, event_epoch, event_type FROM event_feed_scan
  UNION ALL
  SELECT user_id, item_id, event_epoch, event_type FROM purchase_events
)
