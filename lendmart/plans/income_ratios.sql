-- Debt-to-income and instalment-to-salary ratios of every financial row.
SELECT Customer_ID, snapshot_date,
       CAST(CASE WHEN income > 0 THEN CAST(debt AS DOUBLE) / CAST(income AS DOUBLE) END AS FLOAT) AS debt_to_income_ratio,
       CAST(CASE WHEN salary > 0 THEN CAST(emi AS DOUBLE) / CAST(salary AS DOUBLE) END AS FLOAT) AS emi_to_income_ratio
FROM (
    SELECT Customer_ID, snapshot_date,
           (SELECT CASE WHEN abs(x) <= 3.4028234663852886e38 THEN x END FROM (SELECT TRY_CAST(nullif(regexp_extract(replace(Outstanding_Debt, '_', ''), '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1), '') AS FLOAT) AS x)) AS debt, (SELECT CASE WHEN abs(x) <= 3.4028234663852886e38 THEN x END FROM (SELECT TRY_CAST(nullif(regexp_extract(replace(Annual_Income, '_', ''), '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1), '') AS FLOAT) AS x)) AS income,
           CASE WHEN abs(nullif(Total_EMI_per_month, 0)) <= 3.4028234663852886e38 THEN CAST(Total_EMI_per_month AS FLOAT) END AS emi, CASE WHEN abs(Monthly_Inhand_Salary) <= 3.4028234663852886e38 THEN CAST(Monthly_Inhand_Salary AS FLOAT) END AS salary
    FROM features_financials
)
