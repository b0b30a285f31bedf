-- uses: report_kpis, report_status_distribution, report_score_trend
-- uses: report_forest_anomalies, report_problem_transactions, report_recent_transactions
SELECT 'report_kpis' AS report, count(*) AS n_rows, sum(total_records)::BIGINT AS covered_records
FROM report_kpis
UNION ALL
SELECT 'report_status_distribution', count(*), coalesce(sum(n_records), 0)::BIGINT
FROM report_status_distribution
UNION ALL SELECT 'report_score_trend', count(*), NULL FROM report_score_trend
UNION ALL SELECT 'report_forest_anomalies', count(*), NULL FROM report_forest_anomalies
UNION ALL SELECT 'report_problem_transactions', count(*), NULL FROM report_problem_transactions
UNION ALL SELECT 'report_recent_transactions', count(*), NULL FROM report_recent_transactions
