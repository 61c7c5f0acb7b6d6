"""The autoencoder's forward pass, backpropagation and optimizer for a single batch within a task.

The architecture is ``d -> 8 -> batch normalization -> latent code -> 8 -> d``, with tanh on the hidden layers.
Batches hold one payment per *column*, which keeps NumPy's inner loops long.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

HIDDEN_DIM = 8
LATENT_DIM = 4

# Standard defaults for batch normalization and Adam.
NORM_EPSILON = 0.001
NORM_MOMENTUM = 0.99
ADAM_BETA_1 = 0.9
ADAM_BETA_2 = 0.999
ADAM_EPSILON = 1e-7

TRAINABLE_PARAMETERS = (
    "w1",
    "b1",
    "bn_gamma",
    "bn_beta",
    "w2",
    "b2",
    "w3",
    "b3",
    "w4",
    "b4",
)
PARAMETERS = (*TRAINABLE_PARAMETERS, "bn_mean", "bn_var")


def parameter_shapes(
    n_features: int, latent_dim: int = LATENT_DIM
) -> dict[str, tuple[int, int]]:
    """Return the shape of each parameter: (inputs, outputs) for matrices and (n, 1) for vectors."""
    shapes = dict.fromkeys(PARAMETERS, (HIDDEN_DIM, 1))
    shapes.update(
        w1=(n_features, HIDDEN_DIM),
        w2=(HIDDEN_DIM, latent_dim),
        b2=(latent_dim, 1),
        w3=(latent_dim, HIDDEN_DIM),
        w4=(HIDDEN_DIM, n_features),
        b4=(n_features, 1),
    )
    return shapes


class Activations(NamedTuple):
    """Layer outputs and normalization statistics from one forward pass."""

    hidden: np.ndarray
    mean: np.ndarray
    variance: np.ndarray
    unit: np.ndarray
    normalized: np.ndarray
    code: np.ndarray
    decoded: np.ndarray
    reconstruction: np.ndarray


class Network:
    """Autoencoder parameters as named views of one flat vector, so replicas can be averaged and updated as a whole."""

    def __init__(self, n_features: int, latent_dim: int, values: np.ndarray):
        self.n_features = n_features
        self.code_width = latent_dim
        self.values = np.array(values, dtype=float)
        shapes = parameter_shapes(n_features, latent_dim)
        flat_params = np.split(
            self.values, np.cumsum([math.prod(shape) for shape in shapes.values()])[:-1]
        )
        self.parts = {
            name: param.reshape(shapes[name])
            for name, param in zip(shapes, flat_params)
        }
        self.trained = self.values[
            : sum(self.parts[name].size for name in TRAINABLE_PARAMETERS)
        ]

    def __reduce__(self):
        return Network, (self.n_features, self.code_width, self.values)

    @classmethod
    def untrained(cls, n_features: int, latent_dim: int, seed: int) -> Network:
        """Initialize a network with Glorot-uniform weights, zero biases and identity batch normalization."""
        rng = np.random.default_rng(seed)
        params = [
            (
                rng.uniform(-1, 1, shape) * math.sqrt(6 / sum(shape))
                if name.startswith("w")
                else np.full(shape, float(name in ("bn_gamma", "bn_var")))
            )
            for name, shape in parameter_shapes(n_features, latent_dim).items()
        ]
        return cls(n_features, latent_dim, np.concatenate(params, axis=None))

    def with_values(self, values: np.ndarray) -> Network:
        """Return a network with the same architecture and its own copy of ``values``."""
        return Network(self.n_features, self.code_width, values)

    def _dense(self, layer: int, inputs: np.ndarray) -> np.ndarray:
        outputs = self.parts[f"w{layer}"].T @ inputs
        outputs += self.parts[f"b{layer}"]
        return outputs if layer == 4 else np.tanh(outputs, out=outputs)

    def forward(self, z: np.ndarray, batch_statistics: bool = False) -> Activations:
        """Run a forward pass, normalizing with either the running statistics or the batch statistics."""
        params, hidden = self.parts, self._dense(1, z)
        mean = (
            hidden.sum(axis=1, keepdims=True) / z.shape[1]
            if batch_statistics
            else params["bn_mean"]
        )
        x_hat = hidden - mean
        variance = (
            np.vecdot(x_hat, x_hat)[:, None] / z.shape[1]
            if batch_statistics
            else params["bn_var"]
        )
        x_hat *= (variance + NORM_EPSILON) ** -0.5
        normalized = params["bn_gamma"] * x_hat
        normalized += params["bn_beta"]
        code = self._dense(2, normalized)
        decoded = self._dense(3, code)
        return Activations(
            hidden,
            mean,
            variance,
            x_hat,
            normalized,
            code,
            decoded,
            self._dense(4, decoded),
        )

    def total_score(self, z: np.ndarray) -> float:
        """Return the sum of the payments' mean squared reconstruction errors."""
        errors = (self.forward(z).reconstruction - z).ravel()
        return errors @ errors / len(z)

    def gradient(
        self, z: np.ndarray, batch_statistics: bool = False
    ) -> tuple[np.ndarray, Activations]:
        """Return the gradient of the mean batch loss with respect to the trainable parameters, and the activations."""
        params = self.parts
        activations = self.forward(z, batch_statistics)
        grad_output = activations.reconstruction - z
        grad_decoded = (params["w4"] @ grad_output) * (1 - activations.decoded**2)
        grad_code = (params["w3"] @ grad_decoded) * (1 - activations.code**2)
        grad_hidden = params["w2"] @ grad_code
        grads = {
            "bn_gamma": np.vecdot(grad_hidden, activations.unit),
            "bn_beta": grad_hidden.sum(axis=1),
        }
        if batch_statistics:
            grad_hidden -= grads["bn_beta"][:, None] / z.shape[1]
            grad_hidden -= grads["bn_gamma"][:, None] / z.shape[1] * activations.unit
        grad_hidden *= params["bn_gamma"] / np.sqrt(activations.variance + NORM_EPSILON)
        grad_hidden *= 1 - activations.hidden**2

        layers = (
            (z, grad_hidden),
            (activations.normalized, grad_code),
            (activations.code, grad_decoded),
            (activations.decoded, grad_output),
        )
        for layer, (inputs, delta) in enumerate(layers, start=1):
            grads[f"w{layer}"], grads[f"b{layer}"] = inputs @ delta.T, delta.sum(axis=1)
        return (
            np.concatenate([grads[name] for name in TRAINABLE_PARAMETERS], axis=None)
            * (2 / z.size),
            activations,
        )

    def track_statistics(self, activations: Activations, weight: float) -> None:
        """Update the running mean and variance as moving averages, weighting the training batch by ``weight``."""
        for name, value in (
            ("bn_mean", activations.mean),
            ("bn_var", activations.variance),
        ):
            self.parts[name] += weight * (value - self.parts[name])


class Adam(NamedTuple):
    """Adam optimizer state: the first and second moment estimates and the step count."""

    first: np.ndarray
    second: np.ndarray
    steps: float

    @classmethod
    def at_rest(cls, network: Network) -> Adam:
        """Return the initial optimizer state."""
        return cls(np.zeros_like(network.trained), np.zeros_like(network.trained), 0)

    def step(self, network: Network, gradient: np.ndarray, rate: float) -> Adam:
        """Update ``network`` in place and return the optimizer's next state."""
        steps = self.steps + 1
        first_moment = ADAM_BETA_1 * self.first + (1 - ADAM_BETA_1) * gradient
        second_moment = ADAM_BETA_2 * self.second + (1 - ADAM_BETA_2) * gradient**2
        denominator = np.sqrt(second_moment / (1 - ADAM_BETA_2**steps)) + ADAM_EPSILON
        network.trained -= (
            rate * (first_moment / (1 - ADAM_BETA_1**steps)) / denominator
        )
        return Adam(first_moment, second_moment, steps)
