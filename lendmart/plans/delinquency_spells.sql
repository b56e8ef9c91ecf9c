-- Maximal runs of consecutive past-due months per loan.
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
marked AS (
    SELECT loan_id, snapshot_date, dpd,
           lag(snapshot_date) OVER (PARTITION BY loan_id ORDER BY snapshot_date) AS prev_date,
           lag(dpd) OVER (PARTITION BY loan_id ORDER BY snapshot_date) AS prev_dpd
    FROM delinquency
),
starts AS (
    SELECT *, CASE WHEN COALESCE(dpd > 0, false)
                    AND NOT COALESCE(prev_date = CAST(snapshot_date - INTERVAL 1 MONTH AS DATE) AND prev_dpd > 0, false)
                   THEN 1 ELSE 0 END AS s
    FROM marked
),
grouped AS (
    SELECT *, sum(s) OVER (PARTITION BY loan_id ORDER BY snapshot_date ROWS UNBOUNDED PRECEDING) AS spell FROM starts
)
SELECT loan_id, min(snapshot_date) AS spell_start, max(snapshot_date) AS spell_end,
       CAST(count(*) AS INTEGER) AS months, CAST(max(dpd) AS INTEGER) AS max_dpd
FROM grouped
WHERE dpd > 0
GROUP BY loan_id, spell
