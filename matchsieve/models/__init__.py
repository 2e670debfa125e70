"""Rule-based labelling, and training, evaluation and persistence of the three models."""
