"""starmart: turns raw case-management records into a clean star schema and
reports on it, as Spark DataFrame jobs."""
