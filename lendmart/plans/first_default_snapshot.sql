-- First month each loan reached 30 days past due.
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
firsts AS (
    SELECT loan_id, snapshot_date, mob,
           row_number() OVER (PARTITION BY loan_id ORDER BY snapshot_date) AS rn
    FROM delinquency WHERE dpd >= 30
),
observed AS (SELECT loan_id, count(*) AS months_observed FROM delinquency GROUP BY loan_id)
SELECT o.loan_id, f.snapshot_date AS first_default_date, f.mob AS mob_at_default,
       CASE WHEN f.snapshot_date IS NOT NULL THEN 1 ELSE 0 END AS ever_default, o.months_observed
FROM observed o LEFT JOIN firsts f ON f.loan_id = o.loan_id AND f.rn = 1
