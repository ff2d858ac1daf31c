SELECT DISTINCT business_segment, city_name, item_id FROM prepare_ratings WHERE item_id <> 0
