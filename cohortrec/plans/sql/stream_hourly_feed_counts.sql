SELECT timezone('UTC', h) AS window_start, timezone('UTC', h + INTERVAL 1 HOUR) AS window_end, feed, platform,
       count(*) AS events, count(DISTINCT user_id) AS distinct_users
FROM (SELECT date_trunc('hour', timezone('UTC', "timestamp")) AS h, feed, platform, user_id FROM feed_events)
GROUP BY h, feed, platform
