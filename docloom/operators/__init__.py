"""DataFrame-in, DataFrame-out operators and reports."""
