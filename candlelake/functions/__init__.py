"""Column expressions for text, numbers, dates, paths, CSV lines and window frames."""
