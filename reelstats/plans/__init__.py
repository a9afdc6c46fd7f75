"""Query plans: DataFrame-in, DataFrame-out compositions, and the jobs that run them."""
