-- Silver with the UTC date on which each row arrived.
SELECT *, make_timestamp(epoch_us(msg_timestamp))::DATE AS msg_date FROM silver_history
