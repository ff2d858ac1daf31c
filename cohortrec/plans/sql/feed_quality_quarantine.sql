SELECT "timestamp", user_id, package_id, platform, feed, received_at, reason FROM (
  SELECT f.*,
         CASE WHEN f.user_id IS NULL OR f.user_id = 'null' THEN 'missing_user'
              WHEN NOT regexp_matches(trim(f.user_id, __WS__), '^[+-]?[0-9]+$')
                   OR TRY_CAST(trim(f.user_id, __WS__) AS BIGINT) IS NULL THEN 'bad_user'
              WHEN TRY_CAST(trim(f.user_id, __WS__) AS BIGINT) NOT IN (SELECT user_id FROM buyer_accounts) THEN 'unknown_user'
              WHEN f.package_id IS NULL THEN 'missing_item'
              WHEN f.received_at < f."timestamp" THEN 'arrived_before_event' END AS reason
  FROM feed_events f
) WHERE reason IS NOT NULL
