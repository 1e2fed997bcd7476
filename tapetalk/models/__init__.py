"""Statistical and machine learning models fitted to trades and posts."""
