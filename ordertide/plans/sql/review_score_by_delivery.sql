-- Review scores and negative share per delivery status.
SELECT delivery_status, count(*) AS orders, count(avg_review_score) AS reviewed, avg(avg_review_score) AS avg_score,
       CAST(CASE WHEN count(avg_review_score) > 0 THEN
            ((2 * count(*) FILTER (WHERE avg_review_score < 3) * 10000 + count(avg_review_score)) // (2 * count(avg_review_score))) / 10000
       END AS DECIMAL(10,4)) AS negative_share
FROM int_orders_enriched LEFT JOIN int_payments_reviews USING (order_id) GROUP BY 1
