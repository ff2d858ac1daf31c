SELECT user_id, item_id, fetched_at, status, body FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY fetched_at DESC, status DESC, body DESC NULLS LAST) AS rn
  FROM similarity_responses
) WHERE rn = 1
