"""Phone reports: eight daily call counts per office, reconciliation, trends, database transfers."""
