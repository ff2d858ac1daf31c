SELECT order_id, items, CAST(len(items) AS INTEGER) AS n_items FROM (
  SELECT order_id, coalesce(list_sort(list(DISTINCT package_id) FILTER (WHERE package_id IS NOT NULL)), CAST([] AS BIGINT[])) AS items
  FROM order_products GROUP BY order_id
)
