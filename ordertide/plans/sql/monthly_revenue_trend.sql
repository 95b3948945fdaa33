-- Orders, revenue, average order value and growth per purchase month.
WITH m AS (
    SELECT strftime(order_date, '%Y-%m') AS order_month, count(DISTINCT order_id) AS orders,
           CAST(sum(total_revenue) AS DECIMAL(38,2)) AS revenue
    FROM mart_orders GROUP BY 1
)
SELECT m.order_month, m.orders, m.revenue,
       CAST(CASE WHEN m.orders > 0 THEN sign(m.revenue) * ((2 * abs(CAST(m.revenue * 100 AS HUGEINT)) + m.orders) // (2 * m.orders)) / 100 END AS DECIMAL(38,2)) AS avg_order_value,
       p.revenue AS prev_revenue,
       CAST(CASE WHEN p.revenue <> 0 THEN sign(m.revenue - p.revenue) * sign(p.revenue) * ((2 * abs(CAST((m.revenue - p.revenue) * 10000 AS HUGEINT)) * 100 + abs(CAST(p.revenue * 100 AS HUGEINT))) // (2 * abs(CAST(p.revenue * 100 AS HUGEINT)))) / 100 END AS DECIMAL(38,2)) AS growth_pct
FROM m LEFT JOIN m AS p
  ON p.order_month = strftime(CAST(m.order_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
