SELECT user_id, item_id, count(*) AS purchase_days, median(gap) AS median_gap, max(day) AS last_bought,
       max(day) + CAST(ceil(median(gap)) AS INTEGER) AS due_date
FROM (
  SELECT user_id, item_id, day, day - lag(day) OVER (PARTITION BY user_id, item_id ORDER BY day) AS gap
  FROM (
    SELECT DISTINCT o.user_id, p.package_id AS item_id,
           DATE '1970-01-01' + CAST(floor(epoch(o.order_date) / 86400) AS INTEGER) AS day
    FROM buyer_orders o JOIN order_products p ON p.order_id = o.order_id
    WHERE o.user_id IS NOT NULL AND p.package_id IS NOT NULL
  )
)
GROUP BY user_id, item_id
HAVING count(*) >= 3
