"""Whole jobs: request serving, incremental merges and the named batch jobs."""
