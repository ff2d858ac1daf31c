SELECT user_id, item_id, event_epoch, event_type, business_segment, city_name, district_name
FROM attach_order_locations
