-- Labelled loans per month and how many have a feature-store row for their customer.
WITH typed AS (
    SELECT loan_id, snapshot_date, Customer_ID, loan_start_date, tenure, installment_num,
           CAST(loan_amt AS FLOAT) AS loan_amt, CAST(due_amt AS FLOAT) AS due_amt,
           CAST(paid_amt AS FLOAT) AS paid_amt, CAST(overdue_amt AS FLOAT) AS overdue_amt,
           CAST(balance AS FLOAT) AS balance, extract_ts
    FROM lms_loan_daily
    WHERE snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-01' AND day(snapshot_date) = 1
),
ledger AS (
    SELECT * FROM typed
    QUALIFY row_number() OVER (PARTITION BY loan_id, snapshot_date ORDER BY extract_ts DESC NULLS LAST) = 1
),
missed AS (
    SELECT *, installment_num AS mob,
           COALESCE(CAST(ceil(CAST(overdue_amt AS DOUBLE) / nullif(CAST(due_amt AS DOUBLE), 0)) AS INTEGER), 0)
               AS installments_missed
    FROM ledger
),
dated AS (
    SELECT *, CASE WHEN installments_missed > 0
                   THEN CAST(snapshot_date - to_months(installments_missed) AS DATE) END AS first_missed_date
    FROM missed
),
delinquency AS (
    SELECT *, CASE WHEN overdue_amt > 0 THEN CAST(snapshot_date - first_missed_date AS INTEGER) ELSE 0 END AS dpd
    FROM dated
),
labels AS (
    SELECT loan_id, Customer_ID, snapshot_date, CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS label
    FROM delinquency WHERE mob = 6
),
features AS (
    SELECT DISTINCT Customer_ID, snapshot_date FROM features_financials
    WHERE snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-01' AND day(snapshot_date) = 1
),
tagged AS (
    SELECT l.*, f.Customer_ID IS NOT NULL AS has_features
    FROM labels l LEFT JOIN features f ON f.Customer_ID = l.Customer_ID AND f.snapshot_date = l.snapshot_date
)
SELECT snapshot_date, count(*) AS labelled_loans, count(*) FILTER (WHERE has_features) AS with_features,
       count(*) FILTER (WHERE label = 1) AS defaults,
       count(*) FILTER (WHERE label = 1 AND has_features) AS defaults_with_features,
       CAST(count(*) FILTER (WHERE has_features) AS DOUBLE) / count(*) AS feature_share
FROM tagged GROUP BY snapshot_date
