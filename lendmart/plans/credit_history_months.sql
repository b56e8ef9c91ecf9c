-- Credit history text as a whole number of months.
SELECT Customer_ID, snapshot_date, Credit_History_Age,
       CASE WHEN Credit_History_Age IS NOT NULL THEN
           12 * COALESCE(TRY_CAST(regexp_extract(Credit_History_Age, '(\d+) Years', 1) AS INTEGER), 0)
           + COALESCE(TRY_CAST(regexp_extract(Credit_History_Age, '(\d+) Months', 1) AS INTEGER), 0) END
           AS credit_history_months
FROM features_financials
