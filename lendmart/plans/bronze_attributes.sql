-- Attribute feed rows dated on a month start of 2023-01 to 2024-12, as delivered.
SELECT * FROM features_attributes WHERE snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-01' AND day(snapshot_date) = 1
