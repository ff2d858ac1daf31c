SELECT DISTINCT p.user_id, p.item_id, p.event_epoch, p.event_type, p.business_segment, l.city_name, l.district_name
FROM attach_user_profile p
JOIN (SELECT DISTINCT user_id, city_name, district_name FROM buyer_orders) l ON p.user_id = l.user_id
