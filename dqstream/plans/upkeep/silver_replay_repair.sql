SELECT *, count(*) OVER message AS n_copies
FROM silver_history
WINDOW message AS (PARTITION BY topic, msg_partition, msg_offset)
QUALIFY row_number() OVER (
    message
    ORDER BY quality_status = 'DUPLICATE',
        transaction_id, customer_id, amount, payment_method, location, transaction_timestamp,
            status,
        quality_status, quality_reason, msg_timestamp
) = 1
