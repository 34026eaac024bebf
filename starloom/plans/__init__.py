"""Load jobs, checks and reports, written as DataFrame-in, DataFrame-out functions."""
