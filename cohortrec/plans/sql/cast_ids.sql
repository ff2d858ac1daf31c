SELECT user_id_text, user_id, package_id, "timestamp" FROM (
  SELECT user_id AS user_id_text,
         CASE WHEN regexp_matches(trim(user_id, __WS__), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(user_id, __WS__) AS BIGINT) END AS user_id,
         package_id, "timestamp"
  FROM feed_events WHERE user_id IS NOT NULL AND user_id <> 'null'
) WHERE user_id IS NOT NULL
