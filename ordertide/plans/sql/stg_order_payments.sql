-- Staged payments: empty rows and exact repeats dropped, order key stripped
-- and upper-cased, empty text nulled, the value parsed; the type stays text.
WITH kept AS (
    SELECT DISTINCT * FROM raw_order_payments
    WHERE NOT (order_id IS NULL AND payment_sequential IS NULL AND payment_type IS NULL
               AND payment_installments IS NULL AND payment_value IS NULL)
), keyed AS (
    SELECT nullif(upper(regexp_replace(order_id, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')), '') AS order_id,
           payment_sequential, nullif(payment_type, '') AS payment_type, payment_installments,
           regexp_replace(payment_value, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS v
    FROM kept
)
SELECT order_id, payment_sequential, payment_type, payment_installments,
       CASE WHEN regexp_full_match(v, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN try_cast(v AS DECIMAL(18,2)) END AS payment_value
FROM keyed
