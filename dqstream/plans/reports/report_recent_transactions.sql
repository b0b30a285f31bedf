SELECT
    row_number() OVER (
        ORDER BY msg_timestamp DESC, topic, msg_partition, msg_offset,
            transaction_id NULLS FIRST, customer_id NULLS FIRST, amount NULLS FIRST,
            payment_method NULLS FIRST, location NULLS FIRST, status NULLS FIRST,
            quality_status NULLS FIRST, quality_reason NULLS FIRST
    ) AS row_no,
    transaction_id, customer_id, amount, payment_method, location, status,
    quality_status, quality_reason
FROM silver_history
QUALIFY row_no <= 20
