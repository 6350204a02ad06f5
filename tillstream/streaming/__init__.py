"""Shared streaming utilities: running jobs, validating input, publishing and updating results."""
