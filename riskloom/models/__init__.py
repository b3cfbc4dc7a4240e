"""Feature engineering, the fraud classifier and the two anomaly detectors, with their training and scoring jobs."""
