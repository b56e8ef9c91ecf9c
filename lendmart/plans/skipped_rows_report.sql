-- Feed rows a dated backfill of 2023-01 to 2024-12 never ingests, by reason.
SELECT 'lms_loan_daily' AS table_name, reason, count(*) AS rows FROM (
    SELECT CASE WHEN snapshot_date < DATE '2023-01-01' THEN 'before_range'
                WHEN snapshot_date > DATE '2024-12-01' THEN 'after_range'
                WHEN day(snapshot_date) <> 1 THEN 'not_month_start' END AS reason
    FROM lms_loan_daily) WHERE reason IS NOT NULL GROUP BY reason
UNION ALL
SELECT 'features_financials' AS table_name, reason, count(*) AS rows FROM (
    SELECT CASE WHEN snapshot_date < DATE '2023-01-01' THEN 'before_range'
                WHEN snapshot_date > DATE '2024-12-01' THEN 'after_range'
                WHEN day(snapshot_date) <> 1 THEN 'not_month_start' END AS reason
    FROM features_financials) WHERE reason IS NOT NULL GROUP BY reason
UNION ALL
SELECT 'features_attributes' AS table_name, reason, count(*) AS rows FROM (
    SELECT CASE WHEN snapshot_date < DATE '2023-01-01' THEN 'before_range'
                WHEN snapshot_date > DATE '2024-12-01' THEN 'after_range'
                WHEN day(snapshot_date) <> 1 THEN 'not_month_start' END AS reason
    FROM features_attributes) WHERE reason IS NOT NULL GROUP BY reason
UNION ALL
SELECT 'feature_clickstream' AS table_name, reason, count(*) AS rows FROM (
    SELECT CASE WHEN snapshot_date < DATE '2023-01-01' THEN 'before_range'
                WHEN snapshot_date > DATE '2024-12-01' THEN 'after_range'
                WHEN day(snapshot_date) <> 1 THEN 'not_month_start' END AS reason
    FROM feature_clickstream) WHERE reason IS NOT NULL GROUP BY reason
