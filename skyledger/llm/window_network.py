"""A feed-forward network that predicts a masked token's class from its left and right context."""

from collections.abc import Iterable
from dataclasses import dataclass
from math import prod

import numpy as np

_ADAM_BETAS = (0.9, 0.99)
# exp() neither overflows nor underflows float32 for logits up to this magnitude.
_MAX_SAFE_LOGIT = 70.0


@dataclass(frozen=True)
class NetworkConfig:
    """Network sizes: ``reach`` context tokens per side, embedding dimension ``width`` and ``hidden`` tanh units."""

    reach: int = 2
    width: int = 8
    hidden: int = 32


class WindowNetwork:
    """A context-window classifier. Weights are one flat array, so replicas can be averaged regardless of layers."""

    def __init__(
        self, config: NetworkConfig, vocab_size: int, class_priors: np.ndarray
    ):
        """Initialise an untrained network that predicts approximately ``class_priors`` for any context."""
        input_dim = 2 * config.reach * config.width
        hidden_dim = config.hidden
        num_classes = len(class_priors)
        self.layout = config
        # The output bias is stored as the layer's last column, which avoids an extra pass over the logits.
        self._shapes = [
            (vocab_size, config.width),
            (hidden_dim, input_dim),
            (hidden_dim, 1),
            (num_classes, hidden_dim + 1),
        ]
        self.weights = np.zeros(sum(map(prod, self._shapes)), np.float32)
        embedding, hidden, _, output = self._layers()
        rng = np.random.default_rng(0)
        for layer, stddev in (
            (embedding, 0.1),
            (hidden, input_dim**-0.5),
            (output[:, :-1], 0.05),
        ):
            layer[:] = rng.normal(0, stddev, layer.shape)
        output[:, -1] = np.log(class_priors)

    def _layers(self) -> list[np.ndarray]:
        layers, offset = [], 0
        for shape in self._shapes:
            layers.append(self.weights[offset : offset + prod(shape)].reshape(shape))
            offset += prod(shape)
        return layers

    def _forward(
        self, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the inputs (one row per token) and the activations and logits (one column per token)."""
        embedding, hidden, hidden_bias, output = self._layers()
        inputs = embedding.take(contexts, axis=0).reshape(len(contexts), -1)
        activations = np.ones((len(hidden) + 1, len(contexts)), self.weights.dtype)
        np.tanh(hidden @ inputs.T + hidden_bias, out=activations[:-1])
        logits = output @ activations
        if np.abs(output).sum(axis=1).max() > _MAX_SAFE_LOGIT:
            logits -= logits.max(axis=0)
        return inputs, activations, logits

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of the target class for each row of context token ids."""
        logits = self._forward(contexts)[2]
        target_logits = logits[targets, np.arange(len(targets))]
        return target_logits - np.log(_column_sums(np.exp(logits, out=logits)))

    def gradient(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood, in the same layout as ``weights``."""
        embedding, hidden, _, output = self._layers()
        inputs, activations, logits = self._forward(contexts)
        # Leave the softmax errors unnormalised and divide the much smaller activation matrix instead.
        errors = np.exp(logits, out=logits)
        exp_sums = _column_sums(errors)
        errors[targets, np.arange(len(targets))] -= exp_sums
        scaled_activations = activations * (1 / (exp_sums * len(targets)))
        grad_hidden = (output[:, :-1].T @ errors) * (
            scaled_activations[-1] - scaled_activations[:-1] * activations[:-1]
        )

        weights_by_dim = hidden.reshape(len(hidden), -1, self.layout.width).T.reshape(
            -1, len(hidden)
        )
        grad_inputs = (weights_by_dim @ grad_hidden).reshape(self.layout.width, -1)
        token_ids = contexts.T.ravel()
        grad_embedding = np.transpose(
            [
                np.bincount(token_ids, dim_grad, len(embedding))
                for dim_grad in grad_inputs
            ]
        )
        layer_grads = (
            grad_embedding,
            grad_hidden @ inputs,
            grad_hidden.sum(axis=1),
            errors @ scaled_activations.T,
        )
        return np.concatenate(
            [grad.ravel() for grad in layer_grads], dtype=self.weights.dtype
        )

    def train(
        self, minibatches: Iterable[tuple[np.ndarray, np.ndarray]], learning_rate: float
    ) -> int:
        """Run one Adam step per minibatch of contexts and targets, and return the number of tokens processed."""
        (beta1, beta2), num_tokens = _ADAM_BETAS, 0
        first_moment = np.zeros_like(self.weights)
        second_moment = np.zeros_like(self.weights)
        for step, (contexts, targets) in enumerate(minibatches, start=1):
            # The epsilon keeps the moments of unused embeddings from decaying into subnormal floats, which are slow.
            gradient = self.gradient(contexts, targets) + 1e-15
            first_moment += (1 - beta1) * (gradient - first_moment)
            second_moment += (1 - beta2) * (gradient * gradient - second_moment)
            step_size = learning_rate * (1 - beta2**step) ** 0.5 / (1 - beta1**step)
            self.weights = self.weights - step_size * first_moment / (
                np.sqrt(second_moment) + 1e-6
            )
            num_tokens += len(targets)
        return num_tokens


def _column_sums(matrix: np.ndarray) -> np.ndarray:
    return np.ones(len(matrix), matrix.dtype) @ matrix
