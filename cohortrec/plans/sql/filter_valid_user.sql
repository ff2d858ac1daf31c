SELECT "timestamp", user_id, package_id, platform, feed, received_at FROM feed_events
WHERE user_id IS NOT NULL AND user_id <> 'null'
