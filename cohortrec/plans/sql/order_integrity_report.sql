SELECT 'order_without_user' AS "check", count(*) AS rows FROM buyer_orders WHERE user_id IS NULL
UNION ALL
SELECT 'order_without_shipment', count(*) FROM buyer_orders WHERE order_id NOT IN (SELECT order_id FROM order_shipments WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'shipment_unknown_order', count(*) FROM order_shipments s WHERE NOT EXISTS (SELECT 1 FROM buyer_orders o WHERE o.order_id = s.order_id)
UNION ALL
SELECT 'shipment_unknown_branch', count(*) FROM order_shipments s WHERE NOT EXISTS (SELECT 1 FROM branches b WHERE b.id = s.branch_id)
UNION ALL
SELECT 'line_without_shipment', count(*) FROM order_products p WHERE NOT EXISTS (SELECT 1 FROM order_shipments s WHERE s.id = p.shipment_id)
UNION ALL
SELECT 'line_order_mismatch', count(*) FROM order_products p JOIN order_shipments s ON s.id = p.shipment_id WHERE p.order_id <> s.order_id
UNION ALL
SELECT 'line_without_item', count(*) FROM order_products WHERE package_id IS NULL
UNION ALL
SELECT 'repeated_line', (SELECT count(*) FROM order_products) - (SELECT count(*) FROM (SELECT DISTINCT order_id, shipment_id, package_id, quantity FROM order_products))
