-- Raw reviews whose review id is shared with another row.
SELECT r.*, k.n AS key_rows
FROM raw_order_reviews AS r
JOIN (SELECT review_id, count(*) AS n FROM raw_order_reviews GROUP BY 1 HAVING count(*) > 1) AS k
  ON r.review_id IS NOT DISTINCT FROM k.review_id
