-- Share of each start-month cohort at least 30 days past due, per month on book, by how the loans were sold.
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
sold AS (
    SELECT loan_id, unnest(['product', 'channel', 'region']) AS attribute, unnest([product, channel, region]) AS segment
    FROM (SELECT DISTINCT loan_id FROM ledger) LEFT JOIN loan_originations USING (loan_id)
)
SELECT attribute, segment, CAST(date_trunc('month', loan_start_date) AS DATE) AS cohort_month, mob,
       count(DISTINCT loan_id) AS loans,
       count(DISTINCT CASE WHEN dpd >= 30 THEN loan_id END) AS defaulted,
       CAST(count(DISTINCT CASE WHEN dpd >= 30 THEN loan_id END) AS DOUBLE) / count(DISTINCT loan_id) AS default_rate
FROM delinquency JOIN sold USING (loan_id)
WHERE loan_start_date IS NOT NULL AND mob IS NOT NULL
GROUP BY ALL
