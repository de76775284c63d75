"""DataFrame operators: ranking, cleaning, features, KPIs, quality checks and ML."""
