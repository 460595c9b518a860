"""Statistical models for imputing missing values and discovering structure in the data."""
