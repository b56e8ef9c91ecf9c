-- Feed ids delivered more than once in a month, with copies and distinct versions.
SELECT 'lms_loan_daily' AS table_name, entity_id, snapshot_date, copies, versions FROM (
    SELECT loan_id AS entity_id, snapshot_date, sum(n) AS copies, count(*) AS versions FROM (
        SELECT *, count(*) AS n FROM lms_loan_daily
        WHERE snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-01' AND day(snapshot_date) = 1
        GROUP BY ALL) GROUP BY 1, 2) WHERE copies > 1
UNION ALL
SELECT 'features_financials' AS table_name, entity_id, snapshot_date, copies, versions FROM (
    SELECT Customer_ID AS entity_id, snapshot_date, sum(n) AS copies, count(*) AS versions FROM (
        SELECT *, count(*) AS n FROM features_financials
        WHERE snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-01' AND day(snapshot_date) = 1
        GROUP BY ALL) GROUP BY 1, 2) WHERE copies > 1
UNION ALL
SELECT 'features_attributes' AS table_name, entity_id, snapshot_date, copies, versions FROM (
    SELECT Customer_ID AS entity_id, snapshot_date, sum(n) AS copies, count(*) AS versions FROM (
        SELECT *, count(*) AS n FROM features_attributes
        WHERE snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-01' AND day(snapshot_date) = 1
        GROUP BY ALL) GROUP BY 1, 2) WHERE copies > 1
UNION ALL
SELECT 'feature_clickstream' AS table_name, entity_id, snapshot_date, copies, versions FROM (
    SELECT Customer_ID AS entity_id, snapshot_date, sum(n) AS copies, count(*) AS versions FROM (
        SELECT *, count(*) AS n FROM feature_clickstream
        WHERE snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-01' AND day(snapshot_date) = 1
        GROUP BY ALL) GROUP BY 1, 2) WHERE copies > 1
