"""DataFrame-to-DataFrame operators: views, metrics, quality, time series, models."""
