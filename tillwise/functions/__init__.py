"""Column functions: exact money sums, status and reason normalisation, and
calendar parts."""
