SELECT event_day, feed, count(*) FILTER (WHERE lag_us > 3600000000) AS late_rows, count(*) AS total_rows,
       CAST(max(lag_us) // 1000000 AS BIGINT) AS max_lag_seconds
FROM (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_day, feed,
             epoch_us(received_at) - epoch_us("timestamp") AS lag_us FROM feed_events)
GROUP BY event_day, feed
HAVING count(*) FILTER (WHERE lag_us > 3600000000) > 0
