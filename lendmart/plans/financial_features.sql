-- Financial part of the feature store for every financial row.
WITH clean AS (
SELECT Customer_ID, snapshot_date,
       (SELECT CASE WHEN abs(x) <= 3.4028234663852886e38 THEN x END FROM (SELECT TRY_CAST(nullif(regexp_extract(replace(Annual_Income, '_', ''), '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1), '') AS FLOAT) AS x)) AS Annual_Income,
       CASE WHEN abs(Monthly_Inhand_Salary) <= 3.4028234663852886e38 THEN CAST(Monthly_Inhand_Salary AS FLOAT) END AS Monthly_Inhand_Salary,
       CASE WHEN Num_Bank_Accounts BETWEEN 0 AND 20 THEN Num_Bank_Accounts END AS Num_Bank_Accounts,
       CASE WHEN Num_Credit_Card BETWEEN 0 AND 20 THEN Num_Credit_Card END AS Num_Credit_Card,
       CAST(CASE WHEN Interest_Rate BETWEEN 0 AND 100 THEN Interest_Rate END AS FLOAT) AS Interest_Rate,
       (SELECT CASE WHEN v BETWEEN 0 AND 20 THEN v END FROM (SELECT TRY_CAST(trunc(TRY_CAST(regexp_extract(replace(Num_of_Loan, '_', ''), '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+))\s*$', 1) AS DECIMAL(38,18))) AS INTEGER) AS v)) AS Num_of_Loan,
       Type_of_Loan,
       CASE WHEN Delay_from_due_date >= 0 THEN Delay_from_due_date END AS Delay_from_due_date,
       (SELECT CASE WHEN v BETWEEN 0 AND 365 THEN v END FROM (SELECT TRY_CAST(trunc(TRY_CAST(regexp_extract(replace(Num_of_Delayed_Payment, '_', ''), '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+))\s*$', 1) AS DECIMAL(38,18))) AS INTEGER) AS v))
           AS Num_of_Delayed_Payment,
       CASE WHEN regexp_full_match(Changed_Credit_Limit, '_+') THEN NULL ELSE (SELECT CASE WHEN abs(x) <= 3.4028234663852886e38 THEN x END FROM (SELECT TRY_CAST(nullif(regexp_extract(Changed_Credit_Limit, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1), '') AS FLOAT) AS x)) END AS Changed_Credit_Limit,
       Num_Credit_Inquiries,
       CASE WHEN regexp_full_match(Credit_Mix, '_+') THEN NULL ELSE Credit_Mix END AS Credit_Mix,
       (SELECT CASE WHEN abs(x) <= 3.4028234663852886e38 THEN x END FROM (SELECT TRY_CAST(nullif(regexp_extract(replace(Outstanding_Debt, '_', ''), '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1), '') AS FLOAT) AS x)) AS Outstanding_Debt,
       CASE WHEN abs(Credit_Utilization_Ratio) <= 3.4028234663852886e38 THEN CAST(Credit_Utilization_Ratio AS FLOAT) END AS Credit_Utilization_Ratio,
       Credit_History_Age, Payment_of_Min_Amount,
       CASE WHEN abs(nullif(Total_EMI_per_month, 0)) <= 3.4028234663852886e38 THEN CAST(Total_EMI_per_month AS FLOAT) END AS Total_EMI_per_month,
       CASE WHEN regexp_full_match(Amount_invested_monthly, '__-?[0-9.]+__') THEN NULL
            ELSE (SELECT CASE WHEN abs(x) <= 3.4028234663852886e38 THEN x END FROM (SELECT TRY_CAST(nullif(regexp_extract(rtrim(Amount_invested_monthly, '_'), '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1), '') AS FLOAT) AS x)) END AS Amount_invested_monthly,
       CASE WHEN Payment_Behaviour IN ('Low_spent_Small_value_payments', 'Low_spent_Medium_value_payments',
                                       'Low_spent_Large_value_payments', 'High_spent_Small_value_payments',
                                       'High_spent_Medium_value_payments', 'High_spent_Large_value_payments')
            THEN Payment_Behaviour END AS Payment_Behaviour,
       CASE WHEN regexp_full_match(Monthly_Balance, '__-?[0-9.]+__') THEN NULL
            ELSE (SELECT CASE WHEN abs(x) <= 3.4028234663852886e38 THEN x END FROM (SELECT TRY_CAST(nullif(regexp_extract(rtrim(Monthly_Balance, '_'), '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1), '') AS FLOAT) AS x)) END AS Monthly_Balance
FROM features_financials
)
SELECT Customer_ID, snapshot_date, Annual_Income, Monthly_Inhand_Salary, Num_Bank_Accounts, Num_Credit_Card,
       Interest_Rate, Num_of_Loan, trim(regexp_replace(Type_of_Loan, ',?\s+and\s+', ', ', 'g'), ' ') AS Type_of_Loan,
       Delay_from_due_date, Num_of_Delayed_Payment, Changed_Credit_Limit, Num_Credit_Inquiries, Outstanding_Debt,
       Credit_Utilization_Ratio, Total_EMI_per_month, Amount_invested_monthly, Monthly_Balance,
       CASE WHEN Credit_History_Age IS NOT NULL THEN
           12 * COALESCE(TRY_CAST(regexp_extract(Credit_History_Age, '(\d+) Years', 1) AS INTEGER), 0)
           + COALESCE(TRY_CAST(regexp_extract(Credit_History_Age, '(\d+) Months', 1) AS INTEGER), 0) END
           AS credit_history_months,
       CASE Credit_Mix WHEN 'Bad' THEN 0 WHEN 'Standard' THEN 1 WHEN 'Good' THEN 2 END AS credit_mix_encoded,
       CASE Payment_of_Min_Amount WHEN 'No' THEN 0 WHEN 'Yes' THEN 1 END AS payment_of_min_amount_encoded,
       CASE WHEN starts_with(Payment_Behaviour, 'High') THEN 1 WHEN starts_with(Payment_Behaviour, 'Low') THEN 0 END
           AS pb_spend_level,
       CASE WHEN contains(Payment_Behaviour, 'Small') THEN 0 WHEN contains(Payment_Behaviour, 'Medium') THEN 1
            WHEN contains(Payment_Behaviour, 'Large') THEN 2 END AS pb_payment_value_level,
       CAST(CASE WHEN Annual_Income > 0 THEN CAST(Outstanding_Debt AS DOUBLE) / CAST(Annual_Income AS DOUBLE) END AS FLOAT)
           AS debt_to_income_ratio,
       CAST(CASE WHEN Monthly_Inhand_Salary > 0
                 THEN CAST(Total_EMI_per_month AS DOUBLE) / CAST(Monthly_Inhand_Salary AS DOUBLE) END AS FLOAT)
           AS emi_to_income_ratio
FROM clean
