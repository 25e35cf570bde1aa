"""Machine learning: feature stages, the input encoder, classifiers, tuning, and externally trained models."""
