"""Market statistics, trading signals, correlations and models over price series."""
