-- Labels at 6 months on book, 30 days past due, over every ledger date.
WITH ledger AS (
    SELECT loan_id, snapshot_date, Customer_ID, installment_num,
           CAST(due_amt AS FLOAT) AS due_amt, CAST(overdue_amt AS FLOAT) AS overdue_amt
    FROM lms_loan_daily
    QUALIFY row_number() OVER (PARTITION BY loan_id, snapshot_date ORDER BY extract_ts DESC NULLS LAST) = 1
),
missed AS (
    SELECT *, COALESCE(CAST(ceil(CAST(overdue_amt AS DOUBLE) / nullif(CAST(due_amt AS DOUBLE), 0)) AS INTEGER), 0) AS n
    FROM ledger WHERE installment_num = 6
),
dated AS (
    SELECT *, CASE WHEN n > 0 THEN CAST(snapshot_date - to_months(n) AS DATE) END AS first_missed FROM missed
)
SELECT loan_id, Customer_ID,
       CASE WHEN (CASE WHEN overdue_amt > 0 THEN CAST(snapshot_date - first_missed AS INTEGER) ELSE 0 END) >= 30
            THEN 1 ELSE 0 END AS label,
       '30dpd_6mob' AS label_def, snapshot_date
FROM dated
