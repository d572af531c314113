"""Models trained on game data for prediction, segmentation, recommendation and anomaly detection."""
