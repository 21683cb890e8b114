"""Statistical models fitted to ad delivery data."""
