-- Integer codes of credit mix, minimum-payment flag and payment behaviour.
SELECT Customer_ID, snapshot_date, Credit_Mix, Payment_of_Min_Amount, Payment_Behaviour,
       CASE Credit_Mix WHEN 'Bad' THEN 0 WHEN 'Standard' THEN 1 WHEN 'Good' THEN 2 END AS credit_mix_encoded,
       CASE Payment_of_Min_Amount WHEN 'No' THEN 0 WHEN 'Yes' THEN 1 END AS payment_of_min_amount_encoded,
       CASE WHEN starts_with(Payment_Behaviour, 'High') THEN 1 WHEN starts_with(Payment_Behaviour, 'Low') THEN 0 END
           AS pb_spend_level,
       CASE WHEN contains(Payment_Behaviour, 'Small') THEN 0 WHEN contains(Payment_Behaviour, 'Medium') THEN 1
            WHEN contains(Payment_Behaviour, 'Large') THEN 2 END AS pb_payment_value_level
FROM (
    SELECT Customer_ID, snapshot_date,
           CASE WHEN NOT regexp_full_match(Credit_Mix, '_+') THEN Credit_Mix END AS Credit_Mix,
           Payment_of_Min_Amount,
           CASE WHEN regexp_full_match(Payment_Behaviour, '(Low|High)_spent_(Small|Medium|Large)_value_payments')
                THEN Payment_Behaviour END AS Payment_Behaviour
    FROM features_financials
)
