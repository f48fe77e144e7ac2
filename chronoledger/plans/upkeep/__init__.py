"""Maintenance jobs that profile, audit and rewrite the change logs."""
