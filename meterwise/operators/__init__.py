"""DataFrame -> DataFrame operators: requests, dimensions, facts, metrics,
quality checks, calibration, forecasting and sampling."""
