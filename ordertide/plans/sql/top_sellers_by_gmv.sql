-- The ten sellers with the largest sales value, ties included.
WITH s AS (
    SELECT seller_id, CAST(sum(item_total) AS DECIMAL(38,2)) AS gmv, count(DISTINCT order_id) AS orders
    FROM fact_order_items GROUP BY 1 HAVING sum(item_total) IS NOT NULL
), r AS (SELECT *, CAST(rank() OVER (ORDER BY gmv DESC) AS BIGINT) AS seller_rank FROM s),
t AS (SELECT sum(gmv) AS total FROM s)
SELECT r.seller_id, r.gmv, r.orders, r.seller_rank,
       CAST(CASE WHEN t.total <> 0 THEN sign(r.gmv) * sign(t.total) * ((2 * abs(CAST(r.gmv * 100 AS HUGEINT)) * 10000 + abs(CAST(t.total * 100 AS HUGEINT))) // (2 * abs(CAST(t.total * 100 AS HUGEINT)))) / 100 END AS DECIMAL(38,2)) AS share_pct
FROM r, t WHERE r.seller_rank <= 10
