"""Spark-native credit-risk data mart.

Turns raw, snapshot-dated lending feeds into partitioned bronze (raw),
silver (cleaned, one row per key) and gold (label store and point-in-time
feature store) tables, plus portfolio, data-quality and monitoring reports.
Every operator is a DataFrame transformation built from Spark built-ins.
"""
