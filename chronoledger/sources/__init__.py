"""Read logs and write results to storage shared by all executors."""
