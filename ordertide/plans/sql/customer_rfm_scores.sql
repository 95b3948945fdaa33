-- Persons who do worse, by ranks over the whole table.
WITH p AS (
    SELECT customer_unique_id, orders, revenue,
           date_diff('day', last_purchase::DATE, max(last_purchase::DATE) OVER ()) AS days, count(*) OVER () AS n
    FROM unique_customer_value WHERE customer_unique_id IS NOT NULL AND last_purchase IS NOT NULL
)
SELECT customer_unique_id, days AS recency_days, orders AS frequency, revenue AS monetary,
       1 + 5 * (rank() OVER (ORDER BY days DESC) - 1) // n AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // n AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // n AS monetary_score
FROM p
