"""MLlib models on plain columns. Rows with missing values or unseen categories still get a prediction."""
