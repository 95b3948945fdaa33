-- Raw payments with the value parsed as money; the type stays text.
SELECT order_id, payment_sequential, payment_type, payment_installments,
       CASE WHEN regexp_full_match(regexp_replace(payment_value, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
            THEN try_cast(regexp_replace(payment_value, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS DECIMAL(18,2)) END AS payment_value
FROM raw_order_payments
