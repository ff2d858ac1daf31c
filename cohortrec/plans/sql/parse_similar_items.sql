SELECT user_id, item_id, fetched_at, status, __REPLY_ITEMS__ AS similar_items
FROM similarity_responses
