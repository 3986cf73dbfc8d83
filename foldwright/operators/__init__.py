"""DataFrame transformations: profiling, preprocessing, feature engineering, splitting and metrics."""
