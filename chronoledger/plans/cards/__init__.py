"""Card lifecycle reports: statuses, cohorts and credit limits."""
