"""Outlier models with distributed training, and the two anomaly detectors built from them."""
