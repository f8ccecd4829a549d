"""Data profiling, feature engineering and rating prediction for restaurant listings."""
