SELECT o.user_id, coalesce(p.package_id, 0) AS item_id,
       CAST(epoch_us(o.order_date) // 1000000 AS BIGINT) AS event_epoch, 'Purchase' AS event_type
FROM order_products p
JOIN order_shipments s ON p.shipment_id = s.id
JOIN buyer_orders o ON s.order_id = o.order_id
JOIN branches b ON s.branch_id = b.id
WHERE o.user_id IS NOT NULL AND o.order_date >= TIMESTAMPTZ '2023-01-01 00:00:00+00'
  AND b.is_for_business = false
  AND o.user_id IN (SELECT user_id FROM buyer_accounts)
