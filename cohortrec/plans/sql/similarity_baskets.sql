SELECT DISTINCT p.order_id, p.package_id AS item_id
FROM order_products p
JOIN buyer_orders o ON p.order_id = o.order_id
WHERE p.package_id IS NOT NULL AND o.user_id IS NOT NULL
  AND o.user_id NOT IN (SELECT user_id FROM holdout_users)
