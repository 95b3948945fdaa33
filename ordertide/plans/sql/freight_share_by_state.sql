-- Freight as a share of price plus freight per customer state and month.
WITH st AS (SELECT customer_id, min(customer_state) AS customer_state FROM stg_customers GROUP BY 1),
a AS (
    SELECT st.customer_state, f.order_month, count(*) AS items,
           CAST(sum(f.freight_value) AS DECIMAL(38,2)) AS freight, CAST(sum(f.item_total) AS DECIMAL(38,2)) AS item_value
    FROM fact_order_items AS f LEFT JOIN st ON f.customer_id = st.customer_id
    WHERE f.item_total IS NOT NULL GROUP BY 1, 2
)
SELECT *, CAST(CASE WHEN item_value <> 0 THEN sign(freight) * sign(item_value) * ((2 * abs(CAST(freight * 100 AS HUGEINT)) * 10000 + abs(CAST(item_value * 100 AS HUGEINT))) // (2 * abs(CAST(item_value * 100 AS HUGEINT)))) / 10000 END AS DECIMAL(10,4)) AS freight_share
FROM a
