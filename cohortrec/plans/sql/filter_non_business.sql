SELECT id, order_id, branch_id FROM order_shipments
WHERE branch_id IN (SELECT id FROM branches WHERE is_for_business = false)
