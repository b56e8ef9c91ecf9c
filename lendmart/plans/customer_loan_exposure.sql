-- Loans, amounts and worst days past due per customer and month.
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
)
SELECT Customer_ID, snapshot_date, count(*) AS loans, sum(CAST(loan_amt AS DOUBLE)) AS total_loan_amt,
       sum(CAST(balance AS DOUBLE)) AS total_balance, sum(CAST(overdue_amt AS DOUBLE)) AS total_overdue,
       CAST(max(dpd) AS INTEGER) AS max_dpd, count(*) FILTER (WHERE dpd > 0) AS delinquent_loans
FROM delinquency
WHERE Customer_ID IS NOT NULL
GROUP BY 1, 2
