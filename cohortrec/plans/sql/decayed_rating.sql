SELECT user_id, item_id, event_epoch, event_type, rating, exp(-1e-9 * event_epoch) AS decay,
       rating * exp(-1e-9 * event_epoch) AS decayed_rating
FROM event_rating WHERE rating IS NOT NULL
