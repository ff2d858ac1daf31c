SELECT order_id, user_id, order_date, city_name, district_name FROM buyer_orders
WHERE city_name IS NULL OR city_name NOT IN ('Northport', 'Riverton', 'Eastvale')
