"""Credit default models: train/test splitting, training, scoring, explanation and storage."""
