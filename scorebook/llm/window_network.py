"""A small neural network that predicts a token from its left and right context.

The context embeddings feed one hidden layer (Bengio et al., 2003). The output is a hierarchical
softmax: first over frequency bands, then over the tokens in the target band (Goodman, 2001).
Frequent tokens have narrow bands, so probabilities are cheap to compute and still exact.

Token ids are frequency ranks, and the id `n_tokens` marks a document boundary.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Every example updates the hidden layer, so it uses a lower learning rate than the other layers.
_STEP_SCALES = {"hidden": 0.1, "hidden_bias": 0.1, "output": 0.5, "output_bias": 0.2}
# Training takes a few large steps, so the first and second moment estimates decay quickly.
_ADAM_BETAS = np.array([[0.5], [0.95]])


@dataclass(frozen=True)
class NetworkShape:
    """Context window radius (tokens on each side) and layer dimensions."""

    radius: int = 2
    embedding: int = 16
    hidden: int = 32


class WindowNetwork:
    """A network whose layers are views of a flat `parameters` vector, easy to serialise and sum."""

    def __init__(
        self, shape: NetworkShape, n_tokens: int, parameters: np.ndarray | None = None
    ):
        self.shape, self.n_tokens = shape, n_tokens
        self._band_of = np.sqrt(np.arange(n_tokens) / 2).astype(np.int16)
        self._n_bands = int(self._band_of[-1]) + 1
        self._band_starts = np.searchsorted(self._band_of, np.arange(self._n_bands + 1))
        self._neighbours = np.delete(
            np.arange(-shape.radius, shape.radius + 1), shape.radius
        )
        self._shapes = {
            "embedding": (n_tokens + 1, shape.embedding),
            "hidden": (2 * shape.radius * shape.embedding, shape.hidden),
            "hidden_bias": (1, shape.hidden),
            "output": (self._n_bands + n_tokens, shape.hidden),
            "output_bias": (self._n_bands + n_tokens, 1),
        }
        self._ends = np.cumsum(
            [rows * columns for rows, columns in self._shapes.values()]
        )
        self.parameters = (
            np.zeros(self._ends[-1], np.float32) if parameters is None else parameters
        )

    @classmethod
    def from_counts(
        cls, shape: NetworkShape, counts: np.ndarray, seed: int
    ) -> "WindowNetwork":
        """Initialise a network to predict the unigram distribution given by `counts`."""
        network = cls(shape, len(counts))
        rng = np.random.default_rng(seed)
        layers = network.layers(network.parameters)
        for name, stddev in (
            ("embedding", 0.1),
            ("hidden", len(layers["hidden"]) ** -0.5),
        ):
            layers[name][:] = rng.normal(0, stddev, layers[name].shape)
        band_counts = np.add.reduceat(counts, network._band_starts[:-1])
        priors = np.concatenate(
            [band_counts / counts.sum(), counts / band_counts[network._band_of]]
        )
        layers["output_bias"][:, 0] = np.log(priors)
        return network

    def layers(self, vector: np.ndarray) -> dict[str, np.ndarray]:
        """Split a vector with the same layout as `parameters` into one matrix view per layer."""
        parts = np.split(vector, self._ends[:-1])
        return {
            name: part.reshape(shape)
            for (name, shape), part in zip(self._shapes.items(), parts)
        }

    def log_probabilities(
        self, ids: np.ndarray, positions: np.ndarray, gradient: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the log probability of the token at each position, given its context window.

        If passed, `gradient` must be zeroed and receives the negative log-likelihood gradient.
        """
        layers = self.layers(self.parameters)
        order = np.argsort(self._band_of[ids[positions]], kind="stable")
        positions = positions[order]
        context = ids[positions[:, None] + self._neighbours]
        inputs = layers["embedding"].take(context, axis=0).reshape(len(positions), -1)
        hidden = inputs @ layers["hidden"]
        np.tanh(np.add(hidden, layers["hidden_bias"], out=hidden), out=hidden)

        sorted_log_probs = np.zeros(len(positions), np.float32)
        if gradient is not None:
            layer_grads = self.layers(gradient)
            hidden_grad = np.zeros_like(hidden)
        for units, rows, labels in self._choices(ids[positions]):
            label_indices = labels, np.arange(len(labels))
            scores = layers["output"][units] @ hidden[rows].T
            scores += layers["output_bias"][units]
            scores -= scores.max(axis=0)
            sorted_log_probs[rows] += scores[label_indices]
            sum_exp = np.exp(scores, out=scores).sum(axis=0)
            sorted_log_probs[rows] -= np.log(sum_exp)
            if gradient is not None:
                scores /= sum_exp
                scores[label_indices] -= 1
                layer_grads["output"][units] = scores @ hidden[rows]
                layer_grads["output_bias"][units, 0] = scores.sum(axis=1)
                hidden_grad[rows] += scores.T @ layers["output"][units]
        if gradient is not None:
            hidden_grad *= 1 - hidden * hidden
            layer_grads["hidden"][:] = inputs.T @ hidden_grad
            layer_grads["hidden_bias"][0] = hidden_grad.sum(axis=0)
            input_grad = (hidden_grad @ layers["hidden"].T).reshape(context.size, -1)
            for column, column_grad in enumerate(input_grad.T):
                token_grads = np.bincount(
                    context.ravel(), column_grad, self.n_tokens + 1
                )
                layer_grads["embedding"][:, column] = token_grads

        log_probs = np.empty_like(sorted_log_probs)
        log_probs[order] = sorted_log_probs
        return log_probs

    def _choices(
        self, targets: np.ndarray
    ) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Yield (output units, rows, labels) for each softmax. `targets` must be sorted by band."""
        bands = self._band_of[targets]
        yield slice(self._n_bands), slice(None), bands
        bounds = np.searchsorted(bands, np.arange(self._n_bands + 1))
        for band in np.flatnonzero(np.diff(bounds)):
            (start, stop), rows = self._band_starts[band : band + 2], slice(
                *bounds[band : band + 2]
            )
            yield slice(self._n_bands + start, self._n_bands + stop), rows, targets[
                rows
            ] - start


class Adam:
    """Adam optimiser that updates `network` once per batch gradient (Kingma and Ba, 2015)."""

    def __init__(self, network: WindowNetwork):
        self.network = network
        self._steps = 0
        self._means = np.zeros((2, len(network.parameters)))
        self._scales = np.ones_like(network.parameters)
        for name, scales in network.layers(self._scales).items():
            scales *= _STEP_SCALES.get(name, 1.0)

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Apply a batch-summed gradient. Epsilon is 1 to damp gradients smaller than one example's."""
        self._steps += 1
        self._means += (1 - _ADAM_BETAS) * ([gradient, gradient**2] - self._means)
        first_moment, second_moment = self._means / (1 - _ADAM_BETAS**self._steps)
        update = (
            learning_rate * self._scales * first_moment / (np.sqrt(second_moment) + 1)
        )
        parameters = (self.network.parameters - update).astype(np.float32)
        self.network = WindowNetwork(
            self.network.shape, self.network.n_tokens, parameters
        )
