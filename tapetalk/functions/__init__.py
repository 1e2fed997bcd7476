"""Column expressions: calendar buckets, numbers, statistics, text and sentiment."""
