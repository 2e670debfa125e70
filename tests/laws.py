"""Invariants that integrity scores must satisfy regardless of randomness in tree training."""

import numpy as np
import pandas as pd

SCORE_COLUMNS = ["integrity_score", "iso_score", "rf_score", "lr_score"]

_LEVEL_RANGES = {
    "normal": (0, 30),
    "monitor": (30, 60),
    "suspicious": (60, 80),
    "high_alert": (80, 100),
}


def assert_score_invariants(scores: pd.DataFrame) -> None:
    """Assert that scores are in range and consistent with the ensemble weights and alert levels."""
    assert len(scores) > 0
    assert all(scores[column].between(0, 100).all() for column in SCORE_COLUMNS)
    weighted_score = (
        0.35 * scores.iso_score + 0.40 * scores.rf_score + 0.25 * scores.lr_score
    )
    assert np.allclose(scores.integrity_score, weighted_score, atol=0.011)
    for level, group in scores.groupby("alert_level", dropna=False):
        assert group.integrity_score.between(*_LEVEL_RANGES[level]).all()


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    """Compute ROC AUC by pairwise comparison of positive (suspicious) and negative matches."""
    positives = scores[labels == 1].to_numpy()[:, None]
    negatives = scores[labels == 0].to_numpy()
    return float((positives > negatives).mean() + (positives == negatives).mean() / 2)
