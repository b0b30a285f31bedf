SELECT
    CASE
        WHEN grouping(location) = 0 AND grouping(payment_method) = 0 THEN 'both'
        WHEN grouping(location) = 0 THEN 'location'
        WHEN grouping(payment_method) = 0 THEN 'payment_method'
        ELSE 'total'
    END AS breakdown,
    location, payment_method,
    count(*) AS total_records,
    count(*) FILTER (quality_status = 'VALID') AS valid_records,
    count(*) FILTER (quality_status = 'ANOMALY') AS anomaly_records,
    100 * valid_records / total_records AS quality_score
FROM silver_history
GROUP BY CUBE (location, payment_method)
HAVING count(*) > 0
