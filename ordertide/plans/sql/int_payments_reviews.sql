-- Per distinct (order, customer): payments and reviews, each summarized
-- per order before joining.
SELECT o.order_id, o.customer_id, p.total_paid, p.max_installments, p.payment_types_used,
       r.avg_review_score, r.min_review_score, r.review_response_days
FROM (SELECT DISTINCT order_id, customer_id FROM stg_orders) AS o
LEFT JOIN (SELECT order_id, CAST(sum(payment_value) AS DECIMAL(38,2)) AS total_paid,
                  max(payment_installments) AS max_installments,
                  string_agg(DISTINCT payment_type, ',' ORDER BY payment_type) AS payment_types_used
           FROM stg_order_payments GROUP BY order_id) AS p ON o.order_id = p.order_id
LEFT JOIN (SELECT order_id, avg(review_score) AS avg_review_score, min(review_score) AS min_review_score,
                  CAST(date_diff('day', CAST(min(review_creation_date) AS DATE), CAST(max(review_answer_timestamp) AS DATE)) AS BIGINT) AS review_response_days
           FROM stg_order_reviews GROUP BY order_id) AS r ON o.order_id = r.order_id
