"""Whole jobs: read the tables below a base path, run an operator, write or return the result."""
