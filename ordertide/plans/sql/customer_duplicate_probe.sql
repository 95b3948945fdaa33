-- Raw customer rows, distinct ids, and rows with a repeated id.
SELECT coalesce(sum(n), 0) AS total_rows, count(customer_id) AS distinct_ids,
       coalesce(sum(CASE WHEN n > 1 THEN n END), 0) AS duplicated_rows
FROM (SELECT customer_id, count(*) AS n FROM raw_customers GROUP BY 1) AS k
