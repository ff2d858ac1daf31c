SELECT DISTINCT user_id, item_id, event_epoch, event_type FROM purchase_events
