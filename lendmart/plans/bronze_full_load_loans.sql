-- Every loan-ledger feed row, all dates, as delivered.
SELECT loan_id, snapshot_date, Customer_ID, loan_start_date, tenure, installment_num, loan_amt, due_amt,
       paid_amt, overdue_amt, balance, extract_ts
FROM lms_loan_daily
