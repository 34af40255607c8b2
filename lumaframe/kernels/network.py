"""Network architecture and model, with weights in one flat vector that Spark can sum and broadcast."""

from __future__ import annotations

import dataclasses
import functools
import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, get_args

import numpy as np

from lumaframe.kernels import winograd
from lumaframe.kernels.imaging import standardize
from lumaframe.kernels.layers import (
    ACTIVATIONS,
    Dropout,
    FractionalPool,
    Layer,
    PassContext,
    LayerOutput,
)
from lumaframe.schema import IMAGE_SHAPE, Shape

_SCALING_DIVISORS = {"none": 1, "div255": 255, "div256": 256}
# Target number of values in the largest feature map per pass, chosen to fit in the CPU cache.
_VALUES_PER_PASS = 1 << 18
# Batch size for wide convolutions during inference.
_ROWS_PER_SLICE = 32


class ParamSpec(NamedTuple):
    """Location and shape of one parameter tensor in the flat weight vector."""

    layer_no: int
    name: str
    shape: tuple[int, ...]
    span: slice


@dataclass(frozen=True)
class Network:
    """A sequence of layers that maps scaled pixels to class scores.

    ``scaling`` is div256, div255, standardize or none. ``head`` is softmax, or falling_sigmoid
    for independent outputs ``1 / (1 + exp(z))``, whose score is ``-z``. Images that are larger
    than ``shape`` are centre-cropped.
    """

    layers: tuple[Layer, ...]
    scaling: str = "div256"
    head: str = "softmax"
    shape: Shape = IMAGE_SHAPE

    @functools.cached_property
    def shapes(self) -> list[tuple[int, ...]]:
        """The input shape, followed by the output shape of each layer."""
        shapes = [tuple(self.shape)]
        for layer in self.layers:
            shapes.append(layer.layout(shapes[-1])[0])
        return shapes

    @functools.cached_property
    def params(self) -> list[ParamSpec]:
        params, offset = [], 0
        for layer_no, (layer, input_shape) in enumerate(zip(self.layers, self.shapes)):
            for name, shape in layer.layout(input_shape)[1].items():
                params.append(
                    ParamSpec(
                        layer_no, name, shape, slice(offset, offset + math.prod(shape))
                    )
                )
                offset += math.prod(shape)
        return params

    @functools.cached_property
    def wide_convolutions(self) -> list[int]:
        """Indices of the layers that use Winograd convolution during inference."""
        return [
            i
            for i, pair in enumerate(zip(self.layers, self.shapes))
            if winograd.supports_layer(*pair)
        ]

    @property
    def size(self) -> int:
        return self.params[-1].span.stop if self.params else 0

    @property
    def rows_per_pass(self) -> int:
        max_map_size = max(math.prod(shape) for shape in self.shapes)
        return min(256, max(8, max(_VALUES_PER_PASS, self.size) // max_map_size))

    def spans(self, *names: str) -> list[slice]:
        return [param.span for param in self.params if param.name in names]

    def label(self, param: ParamSpec) -> str:
        """Return the parameter's name in checkpoints, such as ``conv0/weights``."""
        return f"{self.layers[param.layer_no].kind}{param.layer_no}/{param.name}"

    def unpack(self, vector: np.ndarray) -> list[dict[str, np.ndarray]]:
        """Return each layer's parameters as views into ``vector``."""
        views = [{} for _ in self.layers]
        for param in self.params:
            views[param.layer_no][param.name] = vector[param.span].reshape(param.shape)
        return views

    def narrowed(
        self, width_scale: float, dropout_scale: float = 1.0, min_units: int = 8
    ) -> Network:
        """Return a copy of the network with scaled hidden widths and dropout rates."""

        def scale_layer(layer: Layer) -> Layer:
            if isinstance(layer, Dropout):
                return Dropout(layer.rate * dropout_scale)
            if getattr(layer, "units", 0) <= self.layers[-1].units:
                return layer
            return dataclasses.replace(
                layer, units=max(min_units, round(layer.units * width_scale))
            )

        return dataclasses.replace(self, layers=tuple(map(scale_layer, self.layers)))

    def describe(self) -> dict:
        layers = [
            {"kind": layer.kind, **dataclasses.asdict(layer)} for layer in self.layers
        ]
        return {
            "layers": layers,
            "scaling": self.scaling,
            "head": self.head,
            "shape": self.shape,
        }

    @classmethod
    def from_description(cls, description: dict) -> Network:
        layer_types = {layer.kind: layer for layer in get_args(Layer)}
        layers = [dict(layer) for layer in description["layers"]]
        layers = tuple(layer_types[layer.pop("kind")](**layer) for layer in layers)
        shape = Shape(*description["shape"])
        return cls(layers, description["scaling"], description["head"], shape)


@dataclass(frozen=True)
class Model:
    """A network and its weights. The weights' dtype sets the precision of all computations."""

    network: Network
    weights: np.ndarray
    step: int = 0

    def leading(self, n_layers: int) -> Model:
        """Return a model truncated to the first ``n_layers`` layers."""
        network = dataclasses.replace(
            self.network, layers=self.network.layers[:n_layers]
        )
        return Model(network, self.weights[: network.size], self.step)

    def activations(
        self, images: np.ndarray, context: PassContext = PassContext()
    ) -> list[np.ndarray]:
        """Return the output of every layer."""
        return [result.output for result in self._forward(images, context)]

    def scores(
        self, images: np.ndarray, context: PassContext = PassContext()
    ) -> np.ndarray:
        """Return class scores, one row per image. A higher score means a more likely class."""
        if context.rows is None and self.network.wide_convolutions:
            return self._sign * self._wide_output(images, context).reshape(
                len(images), -1
            )
        return self._sign * self.activations(images, context)[-1].reshape(
            len(images), -1
        )

    def scores_by_pass(
        self, images: np.ndarray, contexts: Sequence[PassContext]
    ) -> list[np.ndarray]:
        """Return ``scores`` for each inference pass. Layers before any fractional pooling run once."""
        layers, x = self.network.layers, self._scaled(images)
        first_pool = next(
            (i for i, layer in enumerate(layers) if isinstance(layer, FractionalPool)),
            0,
        )
        for result in itertools.islice(
            self._from_layer(0, x, PassContext()), first_pool
        ):
            x = result.output
        outputs = (
            [*self._from_layer(first_pool, x, context)][-1].output
            for context in contexts
        )
        return [self._sign * output.reshape(len(images), -1) for output in outputs]

    def losses(
        self, scores: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each example's loss and its gradient with respect to the scores."""
        targets = np.eye(scores.shape[1], dtype=scores.dtype)[labels]
        if self.network.head == "softmax":
            log_probs = log_softmax(scores)
            return -(log_probs * targets).sum(axis=1), np.exp(log_probs) - targets
        score_grads = (0.5 + 0.5 * np.tanh(scores / 2) - targets) / scores.shape[1]
        return (np.logaddexp(0, scores) - scores * targets).mean(axis=1), score_grads

    def add_gradient(
        self,
        images: np.ndarray,
        labels: np.ndarray,
        grad_sum: np.ndarray,
        context: PassContext = PassContext(),
        factors: dict[int, list] | None = None,
    ) -> np.ndarray:
        """Add the summed loss's gradient to ``grad_sum``; return (loss, correct count, example count).

        For the dense layers in ``factors``, the weight gradient is not computed. Instead, a matrix
        that concatenates each example's inputs and output gradients is appended to the layer's list.
        """
        # Batch normalisation uses statistics of the whole batch, so the batch cannot be split.
        uses_batch_stats = context.rows is not None and self.network.spans("mean")
        chunk_size = len(images) if uses_batch_stats else self.network.rows_per_pass
        metrics = np.zeros(3)
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(images), chunk_size)
        ):
            chunk_context = (
                context
                if context.rows is None
                else context._replace(rows=context.rows[chunk])
            )
            results = list(self._forward(images[chunk], chunk_context))
            scores = self._sign * results[-1].output.reshape(len(labels[chunk]), -1)
            losses, score_grads = self.losses(scores, labels[chunk])
            self._backward(results, self._sign * score_grads, grad_sum, factors or {})
            metrics += (
                losses.sum(),
                (scores.argmax(axis=1) == labels[chunk]).sum(),
                len(losses),
            )
        return metrics

    @property
    def _sign(self) -> int:
        return 1 if self.network.head == "softmax" else -1

    def _forward(
        self, images: np.ndarray, context: PassContext
    ) -> Iterator[LayerOutput]:
        return self._from_layer(0, self._scaled(images), context)

    def _wide_output(self, images: np.ndarray, context: PassContext) -> np.ndarray:
        """Return the last layer's output in inference mode, using Winograd convolutions.

        The wide convolutions run in small batches because their feature maps are large. Later
        layers process all images at once, so that a dense layer's weights are read only once.
        """
        network = self.network
        params = self.network.unpack(self.weights)
        layers = network.layers[: network.wide_convolutions[-1] + 1]
        convs = {
            i: winograd.build_convolution(layers[i], params[i])
            for i in network.wide_convolutions
        }
        output = np.empty(
            (len(images), *network.shapes[len(layers)]), self.weights.dtype
        )
        for start in range(0, len(images), _ROWS_PER_SLICE):
            x = self._scaled(images[start : start + _ROWS_PER_SLICE])
            for layer_no in range(len(layers)):
                x = (
                    convs[layer_no](x)
                    if layer_no in convs
                    else self._applied(layer_no, x, context)
                )
            output[start : start + _ROWS_PER_SLICE] = x
        for result in self._from_layer(len(layers), output, context):
            output = result.output
        return output

    def _applied(
        self, layer_no: int, x: np.ndarray, context: PassContext
    ) -> np.ndarray:
        return next(self._from_layer(layer_no, x, context)).output

    def _scaled(self, images: np.ndarray) -> np.ndarray:
        network, dtype = self.network, self.weights.dtype
        top, left = (
            (actual - target) // 2
            for actual, target in zip(images.shape[1:3], network.shape)
        )
        x = images[
            :, top : top + network.shape.height, left : left + network.shape.width
        ]
        if network.scaling == "standardize":
            return standardize(x, dtype)[0]
        return np.multiply(x, 1 / _SCALING_DIVISORS[network.scaling], dtype=dtype)

    def _from_layer(
        self, start_layer: int, x: np.ndarray, context: PassContext
    ) -> Iterator[LayerOutput]:
        layers_with_params = [
            *zip(self.network.layers, self.network.unpack(self.weights))
        ]
        for layer_no, (layer, params) in enumerate(
            layers_with_params[start_layer:], start_layer
        ):
            result = layer.forward(x, params, context._replace(layer=layer_no))
            activate, _ = ACTIVATIONS[layer.activation]
            x = activate(result.output)
            yield result._replace(output=x)

    def _backward(
        self,
        results: list[LayerOutput],
        output_grads: np.ndarray,
        grad_sum: np.ndarray,
        factors: dict[int, list],
    ) -> None:
        network = self.network
        gradient = output_grads.reshape(results[-1].output.shape)
        first_trainable = network.params[0].layer_no
        layer_grads = network.unpack(grad_sum)
        for layer_no in reversed(range(first_trainable, len(results))):
            result, (_, derivative) = (
                results[layer_no],
                ACTIVATIONS[network.layers[layer_no].activation],
            )
            gradient = gradient * derivative(result.output)
            if layer_no in factors:
                factors[layer_no].append(np.hstack([result.inputs, gradient[:, 0, 0]]))
                layer_grads[layer_no]["bias"] += gradient[:, 0, 0].sum(axis=0)
            else:
                for name, param_grad in result.param_gradients(gradient).items():
                    layer_grads[layer_no][name] += param_grad
            if layer_no > first_trainable:
                gradient = result.input_gradient(gradient)


def log_softmax(scores: np.ndarray) -> np.ndarray:
    shifted = scores - scores.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
