SELECT user_id, item_id, event_epoch, event_type FROM union_interactions
WHERE user_id NOT IN (SELECT user_id FROM holdout_users)
