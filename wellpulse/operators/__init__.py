"""DataFrame operators missing from Spark, designed to spread skewed keys across many tasks."""
