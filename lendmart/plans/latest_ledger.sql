-- One row per loan-month of 2023-01 to 2024-12: the latest export, amounts as 32-bit floats.
SELECT loan_id, snapshot_date, Customer_ID, loan_start_date, tenure, installment_num,
       CAST(loan_amt AS FLOAT) AS loan_amt, CAST(due_amt AS FLOAT) AS due_amt, CAST(paid_amt AS FLOAT) AS paid_amt,
       CAST(overdue_amt AS FLOAT) AS overdue_amt, CAST(balance AS FLOAT) AS balance, extract_ts
FROM lms_loan_daily
WHERE snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-01' AND day(snapshot_date) = 1
QUALIFY row_number() OVER (PARTITION BY loan_id, snapshot_date ORDER BY extract_ts DESC NULLS LAST) = 1
