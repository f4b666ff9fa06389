"""Machine learning models. Spark builds features over all rows; predictive models train only on pre-cutoff data."""
