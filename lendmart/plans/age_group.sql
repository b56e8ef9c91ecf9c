-- Cleaned age and its age group for every attribute row.
SELECT Customer_ID, snapshot_date, Age,
       CASE WHEN Age < 26 THEN 0 WHEN Age < 36 THEN 1 WHEN Age < 46 THEN 2 WHEN Age < 56 THEN 3 ELSE 4 END AS age_group
FROM (SELECT Customer_ID, snapshot_date, CASE WHEN age_num BETWEEN 0 AND 100 THEN age_num END AS Age
      FROM (SELECT *, CASE WHEN regexp_full_match(replace(Age, '_', ''), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*') THEN TRY_CAST(trunc(TRY_CAST(regexp_extract(replace(Age, '_', ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)', 0) AS DECIMAL(38,18))) AS INTEGER) END AS age_num FROM features_attributes))
