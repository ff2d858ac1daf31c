SELECT h.user_id, a.business_segment, o.city_name, o.order_id, p.package_id AS item_id
FROM holdout_users h
JOIN buyer_accounts a ON a.user_id = h.user_id
JOIN buyer_orders o ON o.user_id = h.user_id
JOIN order_products p ON p.order_id = o.order_id
