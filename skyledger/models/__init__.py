"""Models trained on the full dataset with Spark: forecasting, imputation, clustering and fault detection."""
