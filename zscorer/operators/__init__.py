"""Table-level operators: fitting, standardization, data checks and chart data."""
