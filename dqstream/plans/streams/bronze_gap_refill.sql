-- uses: stream_bronze_landing
SELECT * EXCLUDE (batch_id), dense_rank() OVER (ORDER BY batch_id) % 2 = 1 AS refilled
FROM stream_bronze_landing
