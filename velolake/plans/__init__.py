"""Batch jobs that process both feeds from raw responses through bronze and silver to gold."""
