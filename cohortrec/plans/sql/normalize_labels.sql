SELECT order_id, lower(trim(city_name, __WS__)) AS city_name, lower(trim(district_name, __WS__)) AS district_name
FROM buyer_orders
