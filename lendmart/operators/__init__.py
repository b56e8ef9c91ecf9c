"""DataFrame-to-DataFrame operators: snapshots, contracts, de-duplication, delinquency, features, graphs."""
