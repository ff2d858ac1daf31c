SELECT user_id, item_id, rating FROM prepare_ratings WHERE rating IS NOT NULL
