-- Payments and value per type and purchase month, with the month share.
WITH om AS (SELECT order_id, strftime(min(order_purchase_timestamp), '%Y-%m') AS order_month FROM stg_orders GROUP BY 1),
mix AS (
    SELECT om.order_month, p.payment_type, count(*) AS payments, CAST(sum(p.payment_value) AS DECIMAL(38,2)) AS payment_value
    FROM stg_order_payments AS p LEFT JOIN om ON p.order_id = om.order_id GROUP BY 1, 2
), t AS (SELECT order_month, sum(payment_value) AS total FROM mix GROUP BY 1)
SELECT mix.order_month, mix.payment_type, mix.payments, mix.payment_value,
       CAST(CASE WHEN t.total <> 0 THEN sign(mix.payment_value) * sign(t.total) * ((2 * abs(CAST(mix.payment_value * 100 AS HUGEINT)) * 10000 + abs(CAST(t.total * 100 AS HUGEINT))) // (2 * abs(CAST(t.total * 100 AS HUGEINT)))) / 10000 END AS DECIMAL(10,4)) AS value_share
FROM mix JOIN t ON mix.order_month IS NOT DISTINCT FROM t.order_month
