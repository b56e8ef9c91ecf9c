-- Loan-type lists with every 'and' separator rewritten to a comma and a space.
SELECT Customer_ID, snapshot_date, trim(regexp_replace(Type_of_Loan, ',?\s+and\s+', ', ', 'g'), ' ') AS Type_of_Loan
FROM features_financials
