"""Table operators: deduplication, cleaning, reconciliation, checks and reports."""
