-- Rows before and after key de-duplication per feed and month.
SELECT 'lms_loan_daily' AS table_name, snapshot_date, count(*) AS rows_in, count(DISTINCT (loan_id, snapshot_date)) AS rows_out,
       count(*) - count(DISTINCT (loan_id, snapshot_date)) AS dropped
FROM lms_loan_daily WHERE snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-01' AND day(snapshot_date) = 1
GROUP BY snapshot_date
UNION ALL
SELECT 'features_financials' AS table_name, snapshot_date, count(*) AS rows_in, count(DISTINCT (Customer_ID, snapshot_date)) AS rows_out,
       count(*) - count(DISTINCT (Customer_ID, snapshot_date)) AS dropped
FROM features_financials WHERE snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-01' AND day(snapshot_date) = 1
GROUP BY snapshot_date
UNION ALL
SELECT 'features_attributes' AS table_name, snapshot_date, count(*) AS rows_in, count(DISTINCT (Customer_ID, snapshot_date)) AS rows_out,
       count(*) - count(DISTINCT (Customer_ID, snapshot_date)) AS dropped
FROM features_attributes WHERE snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-01' AND day(snapshot_date) = 1
GROUP BY snapshot_date
UNION ALL
SELECT 'feature_clickstream' AS table_name, snapshot_date, count(*) AS rows_in, count(DISTINCT (Customer_ID, snapshot_date)) AS rows_out,
       count(*) - count(DISTINCT (Customer_ID, snapshot_date)) AS dropped
FROM feature_clickstream WHERE snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-01' AND day(snapshot_date) = 1
GROUP BY snapshot_date
