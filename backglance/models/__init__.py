"""Models on point-in-time features. Spark processes all rows; only feature-by-feature matrix algebra is local."""
