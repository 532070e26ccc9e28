"""Restart-safe streaming jobs that update tables as files arrive and accept arbitrarily late data."""
