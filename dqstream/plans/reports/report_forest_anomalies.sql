SELECT
    transaction_id, customer_id, amount, payment_method, location, status,
    quality_status, quality_reason
FROM silver_history
WHERE contains(lower(quality_reason), 'isolation forest anomaly')
