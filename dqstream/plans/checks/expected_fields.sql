-- The keys of a sound payload.
SELECT unnest([
    'transaction_id', 'customer_id', 'amount', 'payment_method', 'location',
    'transaction_timestamp', 'status'
]) AS name
