"""Whole jobs: each reads the tables under a folder and returns the DataFrame the job produces."""
