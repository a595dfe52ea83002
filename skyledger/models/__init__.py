"""Models trained on the fact table: baselines, prediction intervals, forecasts, and city classes and clusters."""
