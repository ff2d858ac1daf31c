SELECT "timestamp", user_id, package_id, platform, feed, received_at FROM feed_events
WHERE "timestamp" >= TIMESTAMPTZ '2023-01-01 00:00:00+00'
