-- Bucket transitions between consecutive calendar months of each loan.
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
bucketed AS (SELECT loan_id, snapshot_date, CASE WHEN dpd IS NULL THEN 'unknown' WHEN dpd = 0 THEN 'current' WHEN dpd <= 29 THEN '1-29'
                WHEN dpd <= 59 THEN '30-59' WHEN dpd <= 89 THEN '60-89' ELSE '90+' END AS bucket FROM delinquency),
moves AS (
    SELECT cur.snapshot_date, prev.bucket AS from_bucket, cur.bucket AS to_bucket
    FROM bucketed cur JOIN bucketed prev
      ON prev.loan_id = cur.loan_id AND prev.snapshot_date = CAST(cur.snapshot_date - INTERVAL 1 MONTH AS DATE)
),
counted AS (SELECT snapshot_date, from_bucket, to_bucket, count(*) AS loans FROM moves GROUP BY 1, 2, 3)
SELECT snapshot_date, from_bucket, to_bucket, loans,
       CAST(loans AS DOUBLE) / sum(loans) OVER (PARTITION BY snapshot_date, from_bucket) AS share
FROM counted
