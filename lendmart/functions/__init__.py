"""Column-level building blocks: parsing, cleaning rules, delinquency and feature encoders."""
