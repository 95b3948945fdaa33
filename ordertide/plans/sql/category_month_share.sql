-- Sales value per category and month with its share of the month.
WITH c AS (
    SELECT order_month, product_category_name, count(*) AS items, CAST(sum(item_total) AS DECIMAL(38,2)) AS revenue
    FROM fact_order_items GROUP BY 1, 2
), t AS (SELECT order_month, sum(revenue) AS total FROM c GROUP BY 1)
SELECT c.order_month, c.product_category_name, c.items, c.revenue,
       CAST(CASE WHEN t.total <> 0 THEN sign(c.revenue) * sign(t.total) * ((2 * abs(CAST(c.revenue * 100 AS HUGEINT)) * 10000 + abs(CAST(t.total * 100 AS HUGEINT))) // (2 * abs(CAST(t.total * 100 AS HUGEINT)))) / 10000 END AS DECIMAL(10,4)) AS month_share
FROM c JOIN t ON c.order_month IS NOT DISTINCT FROM t.order_month
