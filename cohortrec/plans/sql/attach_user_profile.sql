SELECT u.user_id, u.item_id, u.event_epoch, u.event_type, a.business_segment
FROM union_interactions u JOIN filter_active_users a ON u.user_id = a.user_id
