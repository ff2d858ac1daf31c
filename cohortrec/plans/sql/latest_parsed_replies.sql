SELECT user_id, item_id, __REPLY_ITEMS__ AS similar_items
FROM similarity_responses_latest
