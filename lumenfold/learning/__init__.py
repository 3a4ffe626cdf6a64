"""Feature engineering, dataset splits, model training and evaluation."""
