"""Model packages, which bundle a tree ensemble with its calibrator, decision threshold and risk bands."""

from typing import NamedTuple

import numpy as np

from auscult.clinical import REQUEST_DEFAULTS
from auscult.functions.arrays import expit
from auscult.functions.classification import PROBABILITY_EPSILON
from auscult.models.trees import TreeEnsemble

DEFAULT_THRESHOLD = 0.5


class RiskBand(NamedTuple):
    """A probability range up to ``max_score``, with its risk group's prevalence (in percent) and mean score."""

    max_score: float
    risk_group: str
    disease_prevalence: float
    mean_risk_score: float


DEFAULT_BANDS = (RiskBand(1.0, "Moderate", 0.0, 0.0),)


class Calibrator(NamedTuple):
    """Maps raw probabilities to calibrated ones. A no-op if the selected method has no parameters."""

    method: str | None = "none"
    beta_params: tuple[float, float, float] | None = None
    iso_points: tuple[tuple[float, float], ...] | None = None

    def apply(self, raw_probs: np.ndarray) -> np.ndarray:
        """Return the calibrated probabilities."""
        if self.method == "beta" and self.beta_params:
            a, b, m = self.beta_params
            clipped = np.clip(raw_probs, PROBABILITY_EPSILON, 1 - PROBABILITY_EPSILON)
            return expit(a * np.log(clipped) - b * np.log1p(-clipped) + m)
        if self.method == "isotonic" and self.iso_points:
            return np.clip(np.interp(raw_probs, *zip(*self.iso_points)), 0, 1)
        return raw_probs


class ModelPackage(NamedTuple):
    """The artifacts needed to score a request. ``defaults`` are used to impute missing features."""

    model_id: int
    ensemble: TreeEnsemble
    defaults: tuple[float, ...]
    calibrator: Calibrator = Calibrator()
    threshold: float = DEFAULT_THRESHOLD
    bands: tuple[RiskBand, ...] = DEFAULT_BANDS

    @property
    def feature_names(self) -> tuple[str, ...]:
        """The input feature names, ordered by feature index."""
        return self.ensemble.feature_names

    @property
    def risk_groups(self) -> list[str]:
        """The names of the risk groups, in score order."""
        return list(dict.fromkeys(band.risk_group for band in self.bands))

    def completed(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Impute non-finite values in an (n_features, n_rows) matrix with the feature defaults."""
        return np.where(
            np.isfinite(feature_matrix),
            feature_matrix,
            np.array(self.defaults)[:, None],
        )

    def probabilities(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Predict each patient's calibrated probability of disease."""
        return self.calibrator.apply(
            self.ensemble.probabilities(self.completed(feature_matrix))
        )

    def info(self) -> dict:
        """Return model metadata for reports."""
        return {
            "model_id": self.model_id,
            "n_trees": len(self.ensemble.trees),
            "calibration": self.calibrator.method,
            "threshold": self.threshold,
            "risk_groups_available": self.risk_groups,
        }


def new_package(
    ensemble: TreeEnsemble, calibrator: Calibrator = Calibrator()
) -> ModelPackage:
    """Package a newly trained ensemble with standard feature defaults and a placeholder id, threshold and bands."""
    defaults = tuple(REQUEST_DEFAULTS[name] for name in ensemble.feature_names)
    return ModelPackage(0, ensemble, defaults, calibrator)
