-- Financial rows per month with attribute and clickstream matches.
WITH keys AS (
    SELECT DISTINCT Customer_ID, snapshot_date FROM features_financials
    WHERE snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-01' AND day(snapshot_date) = 1
),
attr AS (
    SELECT DISTINCT Customer_ID, snapshot_date FROM features_attributes
    WHERE snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-01' AND day(snapshot_date) = 1
),
clicks AS (
    SELECT DISTINCT Customer_ID, snapshot_date FROM feature_clickstream
    WHERE snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-01' AND day(snapshot_date) = 1
),
tagged AS (
    SELECT k.snapshot_date,
           EXISTS (SELECT 1 FROM attr a WHERE a.Customer_ID = k.Customer_ID AND a.snapshot_date = k.snapshot_date) AS has_attr,
           EXISTS (SELECT 1 FROM clicks c WHERE c.Customer_ID = k.Customer_ID AND c.snapshot_date = k.snapshot_date) AS has_click,
           EXISTS (SELECT 1 FROM clicks c WHERE c.Customer_ID = k.Customer_ID AND c.snapshot_date < k.snapshot_date) AS earlier
    FROM keys k
)
SELECT snapshot_date, count(*) AS financial_rows, count(*) FILTER (WHERE has_attr) AS with_attributes,
       count(*) FILTER (WHERE has_click) AS with_clickstream,
       count(*) FILTER (WHERE NOT has_click AND earlier) AS history_only,
       count(*) FILTER (WHERE NOT has_click AND NOT earlier) AS no_clickstream
FROM tagged GROUP BY snapshot_date
