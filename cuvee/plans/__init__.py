"""Compositions of the operators: the monthly close and its jobs."""
