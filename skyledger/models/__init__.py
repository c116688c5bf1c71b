"""Models for prediction, imputation, segmentation, recommendation and anomaly detection."""
