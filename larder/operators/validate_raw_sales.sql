-- uses: annotated_sales
-- Raw lines cleaning drops, with the first failing rule.
SELECT line_id, raw_order_date AS order_date, raw_quantity AS quantity,
       CASE WHEN NOT date_ok THEN 'bad_date' ELSE 'bad_quantity' END AS reason
FROM annotated_sales WHERE NOT kept
