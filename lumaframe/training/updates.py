"""Optimiser state and the rules for updating weights from a mean gradient."""

import math
from dataclasses import dataclass

import numpy as np

from lumaframe.kernels.network import Network, ParamSpec

# Per-weight state slots for each optimiser, named as they appear in checkpoints.
_OPTIMIZER_SLOTS = {
    "descent": (),
    "nesterov": ("velocity",),
    "adam": ("adam_m", "adam_v"),
    "adadelta": ("gradient_energy", "update_energy"),
}
# Per-batch update rate for the running mean and variance of a batch normalisation layer.
MOMENT_UPDATE_RATE = 0.2
# Weights updated per chunk; small enough for the temporary arrays to fit in the CPU cache.
_UPDATE_CHUNK_SIZE = 1 << 14


@dataclass
class State:
    """Training state carried between steps, with one row of ``tensors`` per entry in ``slots``."""

    step: int
    slots: tuple[str, ...]
    tensors: np.ndarray

    def __getitem__(self, slot: str) -> np.ndarray:
        return self.tensors[self.slots.index(slot)]

    def part(self, span: slice) -> "State":
        """Return a view of a slice of the weights, with an independent step counter."""
        return State(self.step, self.slots, self.tensors[:, span])


@dataclass(frozen=True)
class Optimizer:
    """A gradient-based optimiser; ``method`` is descent, nesterov, adam or adadelta.

    The learning rate is multiplied by ``rate_decay`` every ``decay_every`` steps. ``momentum`` and
    ``energy_decay`` are the decay rates of the gradient's first and second moments.
    ``weight_decay`` adds an L2 penalty of ``weight_decay / 2 * sum(weights ** 2)`` to the loss, for
    the layers in ``decayed_layers`` or for all layers if it is empty. If ``average_decay`` is set,
    the 'averaged' slot holds an exponential moving average of the weights.
    """

    method: str
    rate: float
    rate_decay: float = 1.0
    decay_every: int = 1
    momentum: float = 0.9
    energy_decay: float = 0.999
    epsilon: float = 1e-8
    weight_decay: float = 0.0
    decayed_layers: tuple[int, ...] = ()
    average_decay: float | None = None

    @property
    def slots(self) -> tuple[str, ...]:
        return (
            ("raw", "averaged") if self.average_decay else ("raw",)
        ) + _OPTIMIZER_SLOTS[self.method]

    def start(self, weights: np.ndarray) -> State:
        tensors = [
            weights * (slot not in _OPTIMIZER_SLOTS[self.method]) for slot in self.slots
        ]
        return State(0, self.slots, np.stack(tensors))

    def rate_at(self, step: int) -> float:
        return self.rate * self.rate_decay ** (step // self.decay_every)

    def penalty(self, weights: np.ndarray, param: ParamSpec) -> float:
        """Return the L2 penalty that these weights of ``param`` add to the loss."""
        return (
            self.weight_decay / 2 * float(weights @ weights)
            if self._decays(param)
            else 0.0
        )

    def apply(self, state: State, gradient: np.ndarray, network: Network) -> None:
        """Run ``apply_to`` on every parameter of a network whose state fits in memory."""
        for param in network.params:
            self.apply_to(state.part(param.span), gradient[param.span], param)
        state.step += 1

    def apply_to(
        self, state: State, gradient: np.ndarray, param: ParamSpec | None = None
    ) -> None:
        """Apply one in-place step to a block of a tensor, adding weight decay to ``gradient``."""
        weights = state["raw"]
        learning_rate = self.rate_at(state.step)
        state.step += 1
        if param and param.name in ("mean", "variance"):
            weights += max(MOMENT_UPDATE_RATE, 1 / state.step) * (gradient - weights)
            gradient[:] = 0
        if param and self._decays(param):
            gradient += self.weight_decay * weights
        for start in range(0, len(weights), _UPDATE_CHUNK_SIZE):
            chunk = slice(start, start + _UPDATE_CHUNK_SIZE)
            chunk_state = state.part(chunk)
            weights[chunk] -= learning_rate * self._direction(
                chunk_state, gradient[chunk]
            )
            if self.average_decay:
                decay = min(self.average_decay, (1 + state.step) / (10 + state.step))
                _update_moving_average(
                    chunk_state["averaged"], chunk_state["raw"], decay
                )

    def _decays(self, param: ParamSpec) -> bool:
        is_decayed_layer = (
            not self.decayed_layers or param.layer_no in self.decayed_layers
        )
        return bool(self.weight_decay) and param.name == "weights" and is_decayed_layer

    def _direction(self, state: State, gradient: np.ndarray) -> np.ndarray:
        if self.method == "nesterov":
            velocity = state["velocity"]
            velocity[:] = self.momentum * velocity + gradient
            return gradient + self.momentum * velocity
        if self.method == "adam":
            first_moment = _update_moving_average(
                state["adam_m"], gradient, self.momentum
            )
            second_moment = _update_moving_average(
                state["adam_v"], gradient * gradient, self.energy_decay
            )
            bias_correction = math.sqrt(1 - self.energy_decay**state.step) / (
                1 - self.momentum**state.step
            )
            return (
                bias_correction * first_moment / (np.sqrt(second_moment) + self.epsilon)
            )
        if self.method == "adadelta":
            second_moment = _update_moving_average(
                state["gradient_energy"], gradient * gradient, self.energy_decay
            )
            ratio = (state["update_energy"] + self.epsilon) / (
                second_moment + self.epsilon
            )
            update = gradient * np.sqrt(ratio)
            _update_moving_average(
                state["update_energy"], update * update, self.energy_decay
            )
            return update
        return gradient


def _update_moving_average(
    average: np.ndarray, value: np.ndarray, decay: float
) -> np.ndarray:
    average *= decay
    average += (1 - decay) * value
    return average
