"""Reports on accounts and their linked cards and savings accounts."""
