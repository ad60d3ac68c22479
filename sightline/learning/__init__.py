"""Models for imputing missing values and analysing warehouse data."""
