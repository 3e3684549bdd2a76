"""Table readers and raw-feed parsers with validation and quarantine."""
