"""Network architectures and training configurations, with trial variants that run in seconds."""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from lumaframe.kernels.layers import (
    BatchNorm,
    Conv,
    Dense,
    Dropout,
    FractionalPool,
    GlobalAveragePool,
    MaxPool,
)
from lumaframe.kernels.network import Network
from lumaframe.operators.augmentation import (
    Brightness,
    Contrast,
    Crop,
    Augmentation,
    Flip,
    Shift,
)
from lumaframe.schema import NUM_CLASSES, Shape
from lumaframe.training.blocks import WEIGHTS_PER_BLOCK
from lumaframe.training.updates import Optimizer


@dataclass(frozen=True)
class Recipe:
    """A training configuration: network, optimiser, batching, duration and parallelism.

    ``order``: random (a new sample per batch), shuffled (reshuffled each epoch) or fixed (by the
    examples' ``batch_no``). A run lasts ``epochs`` epochs if that is set, else ``steps`` steps.

    ``start``: the weight initialisation scheme. The initial weights are multiplied by ``gain``.

    ``towers``: the number of shards per batch. Their gradients are averaged, weighted by shard
    size. The result matches single-tower training, even with batch normalisation.

    ``block_weights``: wide layers are stored and updated in blocks of about this many weights.

    ``passes``: the number of forward passes averaged per prediction, for stochastic pooling.
    """

    network: Network
    rule: Optimizer
    batch_size: int
    steps: int = 0
    epochs: int = 0
    order: str = "random"
    start: str = "he"
    gain: float = 1.0
    distortions: tuple[Augmentation, ...] = ()
    towers: int = 1
    passes: int = 1
    seed: int = 42
    block_weights: int = WEIGHTS_PER_BLOCK

    def adjusted(
        self,
        width: float = 1.0,
        dropout: float = 1.0,
        activation: str | None = None,
        **overrides,
    ) -> Recipe:
        """Return a copy with recipe or optimiser fields overridden. None values are ignored.

        ``width`` and ``dropout`` scale the hidden layer widths and the dropout rates.
        ``activation`` replaces the activation of every convolutional layer.
        """
        overrides = {
            name: value for name, value in overrides.items() if value is not None
        }
        network = self.network.narrowed(width, dropout)
        if activation:
            layers = [
                (
                    replace(layer, activation=activation)
                    if isinstance(layer, Conv)
                    else layer
                )
                for layer in network.layers
            ]
            network = replace(network, layers=tuple(layers))
        optimizer_overrides = {
            f.name: overrides.pop(f.name)
            for f in fields(Optimizer)
            if f.name in overrides
        }
        return replace(
            self,
            network=network,
            rule=replace(self.rule, **optimizer_overrides),
            **overrides,
        )


def _stack(activation: str, *layer_specs, then=(), **settings) -> list:
    """Build a layer list, expanding each int to a convolution of that width followed by ``then``."""
    layers = []
    for spec in layer_specs:
        is_width = isinstance(spec, int)
        layers += (
            [Conv(spec, activation=activation, **settings), *then]
            if is_width
            else [spec]
        )
    return layers


def _network(*layers, **settings) -> Network:
    return Network((*layers, Dense(NUM_CLASSES)), **settings)


def _build_allconv_layers(activation: str, reduce_size: int = 3) -> list:
    """Build the all-convolutional backbone (Springenberg et al., 2015), up to its ten 8x8 class maps."""
    downsample = [
        Conv(channels, reduce_size, stride=2, activation=activation)
        for channels in (96, 192)
    ]
    backbone = _stack(
        activation,
        96,
        96,
        downsample[0],
        Dropout(0.5),
        192,
        192,
        downsample[1],
        Dropout(0.5),
        192,
    )
    return backbone + _stack(activation, 192, NUM_CLASSES, size=1)


_SHIFT_AND_FLIP = (Shift(5), Flip())
_SLOW_ADAM = Optimizer("adam", 0.0002, energy_decay=0.99)

# The main network: three pairs of convolutions and one wide dense layer.
CONVNET = Recipe(
    _network(
        Dropout(0.2),
        *_stack("elu", 80, 80, MaxPool(), 160, 160, MaxPool(), 320, 320),
        Dense(2000, "elu"),
        Dropout(0.5),
    ),
    _SLOW_ADAM,
    batch_size=100,
    steps=80_000,
    start="orthogonal",
    distortions=_SHIFT_AND_FLIP,
    towers=8,
)

CONVNET_SHARDED = CONVNET.adjusted(batch_size=500, towers=4)

# A variant without dropout, whose dense layers use independent sigmoid activations.
SIGMOID_NET = replace(
    CONVNET,
    network=_network(
        *_stack("elu", 80, 80, 160, MaxPool(), 160, 320, MaxPool(), 320),
        Dense(2000, "falling_sigmoid"),
        head="falling_sigmoid",
    ),
)

# Four variants that use strided convolutions instead of pooling.
ALLCONV_ELU = Recipe(
    _network(Dropout(0.2), *_build_allconv_layers("elu"), GlobalAveragePool()),
    Optimizer("descent", 0.1, rate_decay=0.99, decay_every=200, weight_decay=0.001),
    batch_size=100,
    steps=180_000,
    start="orthogonal",
    gain=1.5,
    distortions=_SHIFT_AND_FLIP,
    towers=8,
)

ALLCONV_RELU = Recipe(
    _network(
        Dropout(0.2),
        *_build_allconv_layers("relu"),
        GlobalAveragePool(),
        scaling="standardize",
    ),
    Optimizer("descent", 0.1, rate_decay=0.1, decay_every=78_125, average_decay=0.9999),
    batch_size=128,
    steps=1_000_000,
    order="shuffled",
    start="mirrored",
    distortions=(Flip(), Brightness(63), Contrast(0.2, 1.8)),
    towers=8,
)

_RELU6_FIRST, *_RELU6_REST = _build_allconv_layers("relu6")
ALLCONV_RELU6 = replace(
    ALLCONV_RELU,
    network=_network(
        _RELU6_FIRST,
        Dropout(0.2),
        *_RELU6_REST,
        GlobalAveragePool(),
        scaling="standardize",
    ),
    # Layer 7 is the sixth convolution.
    rule=Optimizer(
        "descent", 0.1, weight_decay=0.001, decayed_layers=(7,), average_decay=0.09
    ),
    batch_size=400,
    steps=50_000,
    towers=4,
)

ALLCONV_NESTEROV = Recipe(
    _network(
        *_build_allconv_layers("relu", reduce_size=2), MaxPool(8, 8), scaling="div255"
    ),
    Optimizer("nesterov", 0.1, rate_decay=0.1, decay_every=22_500, weight_decay=0.0005),
    batch_size=100,
    epochs=50,
    order="fixed",
    start="xavier",
    towers=8,
    seed=123,
)

# Nine small convolutions, with fractional pooling reducing the feature maps from 32x32 to 1x1.
FRACTIONAL_NET = Recipe(
    _network(
        *_stack(
            "elu",
            100,
            133,
            178,
            246,
            356,
            533,
            800,
            then=[FractionalPool()],
            size=2,
            padded=False,
        ),
        Conv(1600, size=2, padded=False, activation="elu"),
        Conv(1600, size=1, activation="elu"),
    ),
    Optimizer("adam", 0.00002),
    batch_size=100,
    steps=180_000,
    start="orthogonal",
    distortions=_SHIFT_AND_FLIP,
    towers=8,
    passes=10,
)

# Trained on 24x24 crops, with batch normalisation per position of each feature map.
BATCHNORM_NET = Recipe(
    _network(
        *_stack(
            "elu",
            40,
            40,
            MaxPool(),
            80,
            80,
            MaxPool(),
            160,
            160,
            then=[BatchNorm(True, 1e-6)],
        ),
        Dense(2000, "elu"),
        Dropout(0.5),
        shape=Shape(24, 24, 3),
    ),
    Optimizer("adam", 0.001),
    batch_size=100,
    steps=100_000,
    distortions=(Crop(24, max_offset=7), Flip()),
    towers=4,
)

# Two 5x5 convolutions with max pooling (LeCun et al., 1998), trained for a fixed number of epochs.
LENET = Recipe(
    _network(
        *_stack("relu", 25, 50, then=[MaxPool()], size=5, padded=False),
        Dense(500, "relu"),
        scaling="div255",
    ),
    Optimizer("adam", 0.01, weight_decay=0.0005),
    batch_size=100,
    epochs=50,
    order="fixed",
    towers=8,
    seed=123,
)

# Two fast baselines without data augmentation.
SMALL_NET = Recipe(
    _network(
        *_stack("relu", 16, 32, MaxPool(), 64, 64, MaxPool(), 128), Dense(128, "relu")
    ),
    Optimizer("adam", 0.001),
    batch_size=128,
    steps=2_000,
    towers=8,
)

SMALL_NORMALIZED_NET = Recipe(
    Network(
        (
            Conv(16),
            BatchNorm(False, 0.001, "relu"),
            *_stack("relu", 32, 64, 64),
            Dense(64, "relu"),
            Dense(NUM_CLASSES, "relu"),
        )
    ),
    Optimizer("adam", 0.01),
    batch_size=150,
    steps=2_000,
    towers=5,
)

# Minimal downsampling, so nearly all of its 780 million weights are in one dense layer.
WIDE_NET = Recipe(
    _network(
        *_stack("relu", 32, then=[MaxPool(2, 1)]),
        *_stack("relu", 64, 128, 256, 512, then=[MaxPool(2, 1)], padded=False),
        Dense(4096),
        Dense(4096),
        Dense(1000, "relu"),
        Dropout(0.5),
    ),
    Optimizer("adadelta", 1.0, energy_decay=0.95, epsilon=1e-6),
    batch_size=50,
    epochs=100,
    order="shuffled",
    start="mirrored",
    towers=5,
)

# Trials differ from their base recipes only in width, dropout, learning rate, and steps or epochs.
CONVNET_TRIAL = CONVNET.adjusted(width=0.1, dropout=0.25, steps=30, rate=0.003)
CONVNET_FULL_WIDTH_TRIAL = CONVNET.adjusted(steps=12)
CONVNET_SHARDED_TRIAL = CONVNET_SHARDED.adjusted(
    width=0.05, dropout=0.25, steps=16, rate=0.004
)
SIGMOID_NET_TRIAL = SIGMOID_NET.adjusted(width=0.05, steps=30, rate=0.005)
ALLCONV_ELU_TRIAL = ALLCONV_ELU.adjusted(width=1 / 12, dropout=0.1, steps=50, rate=0.06)
ALLCONV_RELU_TRIAL = ALLCONV_RELU.adjusted(
    width=1 / 12, dropout=0.1, steps=40, rate=0.05
)
ALLCONV_RELU6_TRIAL = ALLCONV_RELU6.adjusted(
    width=1 / 12, dropout=0.1, steps=40, rate=0.05
)
ALLCONV_NESTEROV_TRIAL = ALLCONV_NESTEROV.adjusted(
    width=1 / 12, dropout=0.1, epochs=5, rate=0.02
)
FRACTIONAL_NET_TRIAL = FRACTIONAL_NET.adjusted(width=0.04, steps=40, rate=0.004)
BATCHNORM_NET_TRIAL = BATCHNORM_NET.adjusted(
    width=0.1, dropout=0.25, steps=20, rate=0.004
)
LENET_TRIAL = LENET.adjusted(width=0.4, epochs=2, rate=0.002)
SMALL_NET_TRIAL = SMALL_NET.adjusted(width=0.25, steps=30, rate=0.003)
SMALL_NORMALIZED_NET_TRIAL = SMALL_NORMALIZED_NET.adjusted(
    width=0.25, steps=40, rate=0.0002
)
WIDE_NET_TRIAL = WIDE_NET.adjusted(width=1 / 32, dropout=0.2, epochs=1, rate=0.3)


def with_first_layer_normalized(recipe: Recipe, epsilon: float = 0.001) -> Recipe:
    """Insert per-channel batch normalisation between the first convolution and its activation."""
    first, *rest = recipe.network.layers
    normalized = replace(first, activation="none"), BatchNorm(
        False, epsilon, first.activation
    )
    return replace(recipe, network=replace(recipe.network, layers=(*normalized, *rest)))
