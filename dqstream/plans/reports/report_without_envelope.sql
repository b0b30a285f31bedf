-- uses: report_refresh
SELECT
    report,
    if(report = 'report_recent_transactions', (SELECT count(*) FROM silver_history), n_rows)
        AS n_rows,
    covered_records
FROM report_refresh
