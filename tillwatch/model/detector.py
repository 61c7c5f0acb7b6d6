"""A single model version: the feature list, scaler and network, which must be used together."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

import numpy as np

from tillwatch.model.network import PARAMETERS, Network


class Scaler(NamedTuple):
    """Ordered feature names, with the mean and scale of each feature."""

    feature_names: tuple[str, ...]
    means: np.ndarray
    scales: np.ndarray

    def standardize(self, x: np.ndarray) -> np.ndarray:
        """Standardize a batch with one payment per column."""
        return (x - self.means[:, None]) / self.scales[:, None]

    def places_in(self, feature_names: Sequence[str]) -> list[int]:
        """Return the indices of this scaler's features in a superset feature list."""
        index_by_name = {name: index for index, name in enumerate(feature_names)}
        return [index_by_name[name] for name in self.feature_names]


class Detector(NamedTuple):
    """A scaler and the network trained on its output. The version and timestamp are assigned on save."""

    scaler: Scaler
    network: Network
    version: str | None = None
    saved_at_micros: int | None = None

    @classmethod
    def from_record(cls, record: Mapping[str, Any]) -> Detector:
        """Build a model from a complete row of a model table."""
        feature_names = tuple(record["feature_names"])
        scaler = Scaler(
            feature_names, np.array(record["means"]), np.array(record["scales"])
        )
        values = np.concatenate([record[name] for name in PARAMETERS])
        network = Network(len(feature_names), len(record["b2"]), values)
        return cls(
            scaler, network, record.get("model_version"), record.get("saved_at_micros")
        )

    def to_record(self) -> dict[str, list]:
        """Serialize to the array columns of a model table row. Matrices are flattened in row-major order."""
        return {
            "feature_names": list(self.scaler.feature_names),
            "means": self.scaler.means.tolist(),
            "scales": self.scaler.scales.tolist(),
            **{
                name: param.ravel().tolist()
                for name, param in self.network.parts.items()
            },
        }

    def network_for(self, feature_names: Sequence[str]) -> Network:
        """Return the network expanded to a superset feature list, with zero weights to and from the new features."""
        indices = self.scaler.places_in(feature_names)
        params = dict(self.network.parts)
        expansion = np.equal.outer(np.arange(len(feature_names)), indices)
        params.update(
            w1=expansion @ params["w1"],
            w4=params["w4"] @ expansion.T,
            b4=expansion @ params["b4"],
        )
        return Network(
            len(feature_names),
            self.network.code_width,
            np.concatenate(list(params.values()), axis=None),
        )

    def inspect(self, x: np.ndarray) -> dict[str, np.ndarray]:
        """Compute all model outputs for a batch of unscaled payments, one per column."""
        z = self.scaler.standardize(x)
        activations = self.network.forward(z)
        squared_errors = np.square(z - activations.reconstruction)
        return {
            "anomaly_score": squared_errors.mean(axis=0),
            "baseline_score": np.einsum("fp,fp->p", z, z) / len(z),
            "code": activations.code,
            "reconstruction": activations.reconstruction,
            "squared_errors": squared_errors,
        }
