"""Current state, version history and change tracking for each record."""
