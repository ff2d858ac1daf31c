SELECT DISTINCT business_segment, city_name FROM order_baskets
