-- Loan-months with several export versions whose latest is at month 6: first and latest label.
WITH typed AS (
    SELECT loan_id, snapshot_date, installment_num, CAST(due_amt AS FLOAT) AS due_amt,
           CAST(overdue_amt AS FLOAT) AS overdue_amt, extract_ts
    FROM lms_loan_daily WHERE snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-01' AND day(snapshot_date) = 1
),
versions AS (
    SELECT loan_id, snapshot_date, count(DISTINCT extract_ts) + max(CASE WHEN extract_ts IS NULL THEN 1 ELSE 0 END) AS versions
    FROM typed GROUP BY 1, 2
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY loan_id, snapshot_date ORDER BY extract_ts ASC NULLS FIRST) AS first_rn,
              row_number() OVER (PARTITION BY loan_id, snapshot_date ORDER BY extract_ts DESC NULLS LAST) AS last_rn
    FROM typed
),
labelled AS (
    SELECT *, CASE WHEN (CASE WHEN overdue_amt > 0 THEN CAST(snapshot_date - CAST(snapshot_date - to_months(n) AS DATE) AS INTEGER)
                              ELSE 0 END) >= 30 THEN 1 ELSE 0 END AS label
    FROM (SELECT *, CASE WHEN COALESCE(CAST(ceil(CAST(overdue_amt AS DOUBLE) / nullif(CAST(due_amt AS DOUBLE), 0)) AS INTEGER), 0) > 0
                         THEN CAST(ceil(CAST(overdue_amt AS DOUBLE) / nullif(CAST(due_amt AS DOUBLE), 0)) AS INTEGER) END AS n
          FROM ordered)
)
SELECT v.loan_id, v.snapshot_date, v.versions, f.label AS first_label, l.label AS latest_label, f.label <> l.label AS changed
FROM versions v
JOIN labelled f ON f.loan_id = v.loan_id AND f.snapshot_date = v.snapshot_date AND f.first_rn = 1
JOIN labelled l ON l.loan_id = v.loan_id AND l.snapshot_date = v.snapshot_date AND l.last_rn = 1
WHERE v.versions >= 2 AND l.installment_num = 6
