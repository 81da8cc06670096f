"""Storage for job output: intermediate results, result directories and upserted tables."""
