-- Point-in-time history mean and deviation of each clickstream counter, one row per customer-month and counter.
WITH silver AS (
    SELECT Customer_ID, snapshot_date, CAST(fe_1 AS FLOAT) AS fe_1, CAST(fe_2 AS FLOAT) AS fe_2, CAST(fe_3 AS FLOAT) AS fe_3, CAST(fe_4 AS FLOAT) AS fe_4, CAST(fe_5 AS FLOAT) AS fe_5, CAST(fe_6 AS FLOAT) AS fe_6, CAST(fe_7 AS FLOAT) AS fe_7, CAST(fe_8 AS FLOAT) AS fe_8, CAST(fe_9 AS FLOAT) AS fe_9, CAST(fe_10 AS FLOAT) AS fe_10, CAST(fe_11 AS FLOAT) AS fe_11, CAST(fe_12 AS FLOAT) AS fe_12, CAST(fe_13 AS FLOAT) AS fe_13, CAST(fe_14 AS FLOAT) AS fe_14, CAST(fe_15 AS FLOAT) AS fe_15, CAST(fe_16 AS FLOAT) AS fe_16, CAST(fe_17 AS FLOAT) AS fe_17, CAST(fe_18 AS FLOAT) AS fe_18, CAST(fe_19 AS FLOAT) AS fe_19, CAST(fe_20 AS FLOAT) AS fe_20
    FROM feature_clickstream
    WHERE snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-01' AND day(snapshot_date) = 1
    QUALIFY row_number() OVER (PARTITION BY Customer_ID, snapshot_date ORDER BY fe_1 ASC NULLS LAST, fe_2 ASC NULLS LAST, fe_3 ASC NULLS LAST, fe_4 ASC NULLS LAST, fe_5 ASC NULLS LAST, fe_6 ASC NULLS LAST, fe_7 ASC NULLS LAST, fe_8 ASC NULLS LAST, fe_9 ASC NULLS LAST, fe_10 ASC NULLS LAST, fe_11 ASC NULLS LAST, fe_12 ASC NULLS LAST, fe_13 ASC NULLS LAST, fe_14 ASC NULLS LAST, fe_15 ASC NULLS LAST, fe_16 ASC NULLS LAST, fe_17 ASC NULLS LAST, fe_18 ASC NULLS LAST, fe_19 ASC NULLS LAST, fe_20 ASC NULLS LAST) = 1
),
stats AS (
    SELECT *,
       CAST(CASE WHEN Customer_ID IS NOT NULL THEN avg(fe_1) OVER (PARTITION BY Customer_ID ORDER BY snapshot_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS FLOAT) AS fe_1_mean,
       CAST(CASE WHEN Customer_ID IS NOT NULL THEN stddev_samp(fe_1) OVER (PARTITION BY Customer_ID ORDER BY snapshot_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS FLOAT) AS fe_1_std,
       CAST(CASE WHEN Customer_ID IS NOT NULL THEN avg(fe_2) OVER (PARTITION BY Customer_ID ORDER BY snapshot_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS FLOAT) AS fe_2_mean,
       CAST(CASE WHEN Customer_ID IS NOT NULL THEN stddev_samp(fe_2) OVER (PARTITION BY Customer_ID ORDER BY snapshot_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS FLOAT) AS fe_2_std,
       CAST(CASE WHEN Customer_ID IS NOT NULL THEN avg(fe_3) OVER (PARTITION BY Customer_ID ORDER BY snapshot_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS FLOAT) AS fe_3_mean,
       CAST(CASE WHEN Customer_ID IS NOT NULL THEN stddev_samp(fe_3) OVER (PARTITION BY Customer_ID ORDER BY snapshot_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS FLOAT) AS fe_3_std,
       CAST(CASE WHEN Customer_ID IS NOT NULL THEN avg(fe_4) OVER (PARTITION BY Customer_ID ORDER BY snapshot_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS FLOAT) AS fe_4_mean,
       CAST(CASE WHEN Customer_ID IS NOT NULL THEN stddev_samp(fe_4) OVER (PARTITION BY Customer_ID ORDER BY snapshot_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS FLOAT) AS fe_4_std,
       CAST(CASE WHEN Customer_ID IS NOT NULL THEN avg(fe_5) OVER (PARTITION BY Customer_ID ORDER BY snapshot_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS FLOAT) AS fe_5_mean,
       CAST(CASE WHEN Customer_ID IS NOT NULL THEN stddev_samp(fe_5) OVER (PARTITION BY Customer_ID ORDER BY snapshot_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS FLOAT) AS fe_5_std,
       CAST(CASE WHEN Customer_ID IS NOT NULL THEN avg(fe_6) OVER (PARTITION BY Customer_ID ORDER BY snapshot_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS FLOAT) AS fe_6_mean,
       CAST(CASE WHEN Customer_ID IS NOT NULL THEN stddev_samp(fe_6) OVER (PARTITION BY Customer_ID ORDER BY snapshot_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS FLOAT) AS fe_6_std,
       CAST(CASE WHEN Customer_ID IS NOT NULL THEN avg(fe_7) OVER (PARTITION BY Customer_ID ORDER BY snapshot_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS FLOAT) AS fe_7_mean,
       CAST(CASE WHEN Customer_ID IS NOT NULL THEN stddev_samp(fe_7) OVER (PARTITION BY Customer_ID ORDER BY snapshot_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS FLOAT) AS fe_7_std,
       CAST(CASE WHEN Customer_ID IS NOT NULL THEN avg(fe_8) OVER (PARTITION BY Customer_ID ORDER BY snapshot_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS FLOAT) AS fe_8_mean,
       CAST(CASE WHEN Customer_ID IS NOT NULL THEN stddev_samp(fe_8) OVER (PARTITION BY Customer_ID ORDER BY snapshot_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS FLOAT) AS fe_8_std,
       CAST(CASE WHEN Customer_ID IS NOT NULL THEN avg(fe_9) OVER (PARTITION BY Customer_ID ORDER BY snapshot_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS FLOAT) AS fe_9_mean,
       CAST(CASE WHEN Customer_ID IS NOT NULL THEN stddev_samp(fe_9) OVER (PARTITION BY Customer_ID ORDER BY snapshot_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS FLOAT) AS fe_9_std,
       CAST(CASE WHEN Customer_ID IS NOT NULL THEN avg(fe_10) OVER (PARTITION BY Customer_ID ORDER BY snapshot_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS FLOAT) AS fe_10_mean,
       CAST(CASE WHEN Customer_ID IS NOT NULL THEN stddev_samp(fe_10) OVER (PARTITION BY Customer_ID ORDER BY snapshot_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS FLOAT) AS fe_10_std,
       CAST(CASE WHEN Customer_ID IS NOT NULL THEN avg(fe_11) OVER (PARTITION BY Customer_ID ORDER BY snapshot_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS FLOAT) AS fe_11_mean,
       CAST(CASE WHEN Customer_ID IS NOT NULL THEN stddev_samp(fe_11) OVER (PARTITION BY Customer_ID ORDER BY snapshot_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS FLOAT) AS fe_11_std,
       CAST(CASE WHEN Customer_ID IS NOT NULL THEN avg(fe_12) OVER (PARTITION BY Customer_ID ORDER BY snapshot_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS FLOAT) AS fe_12_mean,
       CAST(CASE WHEN Customer_ID IS NOT NULL THEN stddev_samp(fe_12) OVER (PARTITION BY Customer_ID ORDER BY snapshot_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS FLOAT) AS fe_12_std,
       CAST(CASE WHEN Customer_ID IS NOT NULL THEN avg(fe_13) OVER (PARTITION BY Customer_ID ORDER BY snapshot_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS FLOAT) AS fe_13_mean,
       CAST(CASE WHEN Customer_ID IS NOT NULL THEN stddev_samp(fe_13) OVER (PARTITION BY Customer_ID ORDER BY snapshot_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS FLOAT) AS fe_13_std,
       CAST(CASE WHEN Customer_ID IS NOT NULL THEN avg(fe_14) OVER (PARTITION BY Customer_ID ORDER BY snapshot_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS FLOAT) AS fe_14_mean,
       CAST(CASE WHEN Customer_ID IS NOT NULL THEN stddev_samp(fe_14) OVER (PARTITION BY Customer_ID ORDER BY snapshot_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS FLOAT) AS fe_14_std,
       CAST(CASE WHEN Customer_ID IS NOT NULL THEN avg(fe_15) OVER (PARTITION BY Customer_ID ORDER BY snapshot_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS FLOAT) AS fe_15_mean,
       CAST(CASE WHEN Customer_ID IS NOT NULL THEN stddev_samp(fe_15) OVER (PARTITION BY Customer_ID ORDER BY snapshot_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS FLOAT) AS fe_15_std,
       CAST(CASE WHEN Customer_ID IS NOT NULL THEN avg(fe_16) OVER (PARTITION BY Customer_ID ORDER BY snapshot_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS FLOAT) AS fe_16_mean,
       CAST(CASE WHEN Customer_ID IS NOT NULL THEN stddev_samp(fe_16) OVER (PARTITION BY Customer_ID ORDER BY snapshot_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS FLOAT) AS fe_16_std,
       CAST(CASE WHEN Customer_ID IS NOT NULL THEN avg(fe_17) OVER (PARTITION BY Customer_ID ORDER BY snapshot_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS FLOAT) AS fe_17_mean,
       CAST(CASE WHEN Customer_ID IS NOT NULL THEN stddev_samp(fe_17) OVER (PARTITION BY Customer_ID ORDER BY snapshot_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS FLOAT) AS fe_17_std,
       CAST(CASE WHEN Customer_ID IS NOT NULL THEN avg(fe_18) OVER (PARTITION BY Customer_ID ORDER BY snapshot_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS FLOAT) AS fe_18_mean,
       CAST(CASE WHEN Customer_ID IS NOT NULL THEN stddev_samp(fe_18) OVER (PARTITION BY Customer_ID ORDER BY snapshot_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS FLOAT) AS fe_18_std,
       CAST(CASE WHEN Customer_ID IS NOT NULL THEN avg(fe_19) OVER (PARTITION BY Customer_ID ORDER BY snapshot_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS FLOAT) AS fe_19_mean,
       CAST(CASE WHEN Customer_ID IS NOT NULL THEN stddev_samp(fe_19) OVER (PARTITION BY Customer_ID ORDER BY snapshot_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS FLOAT) AS fe_19_std,
       CAST(CASE WHEN Customer_ID IS NOT NULL THEN avg(fe_20) OVER (PARTITION BY Customer_ID ORDER BY snapshot_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS FLOAT) AS fe_20_mean,
       CAST(CASE WHEN Customer_ID IS NOT NULL THEN stddev_samp(fe_20) OVER (PARTITION BY Customer_ID ORDER BY snapshot_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS FLOAT) AS fe_20_std
    FROM silver
)
SELECT s.Customer_ID, s.snapshot_date, u.feature, u.value, u.history_mean, u.history_std
FROM stats s,
    LATERAL (VALUES
        ('fe_1', fe_1, fe_1_mean, fe_1_std),
        ('fe_2', fe_2, fe_2_mean, fe_2_std),
        ('fe_3', fe_3, fe_3_mean, fe_3_std),
        ('fe_4', fe_4, fe_4_mean, fe_4_std),
        ('fe_5', fe_5, fe_5_mean, fe_5_std),
        ('fe_6', fe_6, fe_6_mean, fe_6_std),
        ('fe_7', fe_7, fe_7_mean, fe_7_std),
        ('fe_8', fe_8, fe_8_mean, fe_8_std),
        ('fe_9', fe_9, fe_9_mean, fe_9_std),
        ('fe_10', fe_10, fe_10_mean, fe_10_std),
        ('fe_11', fe_11, fe_11_mean, fe_11_std),
        ('fe_12', fe_12, fe_12_mean, fe_12_std),
        ('fe_13', fe_13, fe_13_mean, fe_13_std),
        ('fe_14', fe_14, fe_14_mean, fe_14_std),
        ('fe_15', fe_15, fe_15_mean, fe_15_std),
        ('fe_16', fe_16, fe_16_mean, fe_16_std),
        ('fe_17', fe_17, fe_17_mean, fe_17_std),
        ('fe_18', fe_18, fe_18_mean, fe_18_std),
        ('fe_19', fe_19, fe_19_mean, fe_19_std),
        ('fe_20', fe_20, fe_20_mean, fe_20_std)
    ) AS u(feature, value, history_mean, history_std)
