-- The three best-selling categories of every month, ties included.
SELECT order_month, product_category_name, revenue, category_rank FROM (
    SELECT order_month, product_category_name, revenue,
           CAST(rank() OVER (PARTITION BY order_month ORDER BY revenue DESC) AS BIGINT) AS category_rank
    FROM (SELECT order_month, product_category_name, CAST(sum(item_total) AS DECIMAL(38,2)) AS revenue
          FROM fact_order_items GROUP BY 1, 2) AS c
    WHERE order_month IS NOT NULL AND revenue IS NOT NULL
) AS r WHERE category_rank <= 3
