-- Loan-ledger feed rows dated on a month start of 2023-01 to 2024-12, as delivered.
SELECT loan_id, snapshot_date, Customer_ID, loan_start_date, tenure, installment_num, loan_amt, due_amt,
       paid_amt, overdue_amt, balance, extract_ts
FROM lms_loan_daily WHERE snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-01' AND day(snapshot_date) = 1
