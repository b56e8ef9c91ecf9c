-- Row sum and mean of the twenty counters, NULL counted as 0.
SELECT Customer_ID, snapshot_date, CAST(total AS FLOAT) AS fe_sum, CAST(total / 20.0 AS FLOAT) AS fe_mean
FROM (
    SELECT Customer_ID, snapshot_date,
           COALESCE(CAST(fe_1 AS DOUBLE), 0) + COALESCE(CAST(fe_2 AS DOUBLE), 0) + COALESCE(CAST(fe_3 AS DOUBLE), 0)
         + COALESCE(CAST(fe_4 AS DOUBLE), 0) + COALESCE(CAST(fe_5 AS DOUBLE), 0) + COALESCE(CAST(fe_6 AS DOUBLE), 0)
         + COALESCE(CAST(fe_7 AS DOUBLE), 0) + COALESCE(CAST(fe_8 AS DOUBLE), 0) + COALESCE(CAST(fe_9 AS DOUBLE), 0)
         + COALESCE(CAST(fe_10 AS DOUBLE), 0) + COALESCE(CAST(fe_11 AS DOUBLE), 0) + COALESCE(CAST(fe_12 AS DOUBLE), 0)
         + COALESCE(CAST(fe_13 AS DOUBLE), 0) + COALESCE(CAST(fe_14 AS DOUBLE), 0) + COALESCE(CAST(fe_15 AS DOUBLE), 0)
         + COALESCE(CAST(fe_16 AS DOUBLE), 0) + COALESCE(CAST(fe_17 AS DOUBLE), 0) + COALESCE(CAST(fe_18 AS DOUBLE), 0)
         + COALESCE(CAST(fe_19 AS DOUBLE), 0) + COALESCE(CAST(fe_20 AS DOUBLE), 0) AS total
    FROM feature_clickstream
)
