"""Feature engineering, boosted-tree classifiers and forecast evaluation metrics."""
