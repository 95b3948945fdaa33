-- Customer ids rolled up to persons.
WITH ids AS (SELECT DISTINCT customer_unique_id, customer_id FROM stg_customers),
po AS (
    SELECT ids.customer_unique_id, o.order_id, min(o.order_purchase_timestamp) AS t, max(o.order_purchase_timestamp) AS latest
    FROM ids JOIN stg_orders AS o ON ids.customer_id = o.customer_id GROUP BY 1, 2
),
rev AS (SELECT order_id, sum(price + freight_value) AS r FROM stg_order_items GROUP BY 1),
pp AS (
    SELECT po.customer_unique_id, count(DISTINCT po.order_id) AS orders, sum(coalesce(rev.r, 0)) AS revenue
    FROM po LEFT JOIN rev ON po.order_id = rev.order_id WHERE po.order_id IS NOT NULL GROUP BY 1
),
tm AS (SELECT customer_unique_id, min(t) AS f, max(latest) AS l FROM po GROUP BY 1),
c AS (SELECT customer_unique_id, count(DISTINCT customer_id) AS customer_ids FROM stg_customers GROUP BY 1)
SELECT c.customer_unique_id, c.customer_ids, coalesce(pp.orders, 0) AS orders,
       CAST(coalesce(pp.revenue, 0) AS DECIMAL(38,2)) AS revenue, tm.f AS first_purchase, tm.l AS last_purchase,
       coalesce(pp.orders, 0) >= 2 AS repeat_buyer
FROM c LEFT JOIN pp ON c.customer_unique_id IS NOT DISTINCT FROM pp.customer_unique_id
       LEFT JOIN tm ON c.customer_unique_id IS NOT DISTINCT FROM tm.customer_unique_id
