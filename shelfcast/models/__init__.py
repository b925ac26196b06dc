"""Model preparation, boosted-tree training and tuning, scoring and forecasting on MLlib."""
