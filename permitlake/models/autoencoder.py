"""Autoencoder anomaly detection: a high reconstruction error indicates an unusual combination of features.

Training uses model averaging (McMahan et al., 2017). In each epoch every shard trains a local copy of the
weights in its own task, and Spark averages the copies, so only the weights leave the executors.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, get, lit, pandas_udf, pmod, xxhash64

from permitlake.models.scoring import SCALING_SCHEMA, Scaling, get_top_contribution
from permitlake.operators.frames import create_literal_df
from permitlake.plans.features import FEATURES
from permitlake.session import register_pickle_by_value
from permitlake.storage.warehouse import Warehouse

register_pickle_by_value(__name__)

_MOMENTUM_DECAY, _VARIANCE_DECAY = 0.9, 0.999
_MIN_SHARDS = 4
_MODEL_SCHEMA = f"""
    hidden array<int>, passes int, steps int, batch_size int, learning_rate double, shard_size int, seed int,
    {SCALING_SCHEMA}, losses array<double>, weights array<double>
"""


@dataclass(frozen=True)
class AutoencoderSettings:
    hidden: tuple[int, ...] = (16, 4, 16)
    passes: int = 6
    # Minimum steps per shard per epoch. A larger shard takes as many as it needs to cover all its rows.
    steps: int = 300
    batch_size: int = 128
    learning_rate: float = 0.01
    shard_size: int = 25_000
    seed: int = 1


class Network:
    """A tanh network with a linear output, whose weights and biases are views of one flat vector."""

    def __init__(
        self,
        input_dim: int,
        hidden: Sequence[int],
        weights: Sequence[float] | None = None,
    ) -> None:
        shapes = [
            (fan_in + 1, fan_out)
            for fan_in, fan_out in pairwise([input_dim, *hidden, input_dim])
        ]
        ends = np.cumsum([math.prod(shape) for shape in shapes])
        self.weights = np.zeros(ends[-1]) if weights is None else np.array(weights)
        parts = np.split(self.weights, ends[:-1])
        # A layer's last row holds its biases.
        self.layers = [
            part.reshape(shape) for part, shape in zip(parts, shapes, strict=True)
        ]

    def randomise(self, rng: np.random.Generator) -> None:
        for layer in self.layers:
            layer[:-1] = rng.normal(
                scale=math.sqrt(2 / sum(layer.shape)), size=layer[:-1].shape
            )

    def activations(self, points: np.ndarray) -> list[np.ndarray]:
        outputs = [points]
        for layer in self.layers:
            linear = outputs[-1] @ layer[:-1] + layer[-1]
            outputs.append(linear if layer is self.layers[-1] else np.tanh(linear))
        return outputs

    def squared_errors(self, points: np.ndarray) -> np.ndarray:
        return (self.activations(points)[-1] - points) ** 2

    def gradient(self, points: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean Huber loss, which limits the influence of anomalies on the fit."""
        *layer_inputs, output = self.activations(points)
        delta = np.clip(output - points, -1, 1) / points.size
        gradients = []
        for layer, layer_input in zip(
            reversed(self.layers), reversed(layer_inputs), strict=True
        ):
            gradients.append(
                np.vstack([layer_input.T @ delta, delta.sum(axis=0)]).ravel()
            )
            delta = delta @ layer[:-1].T * (1 - layer_input**2)
        return np.concatenate(gradients[::-1])

    def descend(self, batches: np.ndarray, learning_rate: float) -> None:
        """Run one Adam step per batch."""
        momentum = np.zeros_like(self.weights)
        variance = np.zeros_like(self.weights)
        for step, batch in enumerate(batches, start=1):
            gradient = self.gradient(batch)
            momentum += (1 - _MOMENTUM_DECAY) * (gradient - momentum)
            variance += (1 - _VARIANCE_DECAY) * (gradient**2 - variance)
            direction = momentum / (1 - _MOMENTUM_DECAY**step)
            self.weights -= (
                learning_rate
                * direction
                / (np.sqrt(variance / (1 - _VARIANCE_DECAY**step)) + 1e-8)
            )


def make_minibatches(
    num_rows: int, settings: AutoencoderSettings, rng: np.random.Generator
) -> np.ndarray:
    """Return the row indices of each minibatch for one epoch over a shard. Every row appears at least once."""
    steps = max(settings.steps, math.ceil(num_rows / settings.batch_size))
    return np.resize(rng.permutation(num_rows), (steps, settings.batch_size))


def _train_epoch(
    shards: DataFrame, weights: np.ndarray, settings: AutoencoderSettings, epoch: int
) -> tuple[np.ndarray, float]:
    """Return the averaged weights after one epoch, and the mean squared error before it."""

    def train_shard(shard: pd.DataFrame) -> pd.DataFrame:
        points = np.stack(shard.sort_values("subject_id")["point"])
        network = Network(points.shape[1], settings.hidden, weights)
        loss = network.squared_errors(points).mean()
        rng = np.random.default_rng([settings.seed, epoch, shard["shard"].iloc[0]])
        network.descend(
            points[make_minibatches(len(points), settings, rng)],
            settings.learning_rate / epoch,
        )
        local_weights = pd.DataFrame(
            {"slot": range(len(weights)), "weight": network.weights}
        )
        return local_weights.assign(loss=loss, people=len(points))

    def weighted_average(name: str) -> Column:
        # Decimal sums are independent of summation order, which makes training reproducible.
        return expr(
            f"double(sum(CAST({name} * people AS decimal(38, 15)))) / sum(people)"
        ).alias(name)

    shard_weights = shards.groupBy("shard").applyInPandas(
        train_shard, "slot int, weight double, loss double, people bigint"
    )
    averages = sorted(
        shard_weights.groupBy("slot")
        .agg(weighted_average("weight"), weighted_average("loss"))
        .collect()
    )
    return np.array([row.weight for row in averages]), averages[0].loss


def train_autoencoder(
    stored_features: DataFrame,
    model_store: Warehouse,
    settings: AutoencoderSettings = AutoencoderSettings(),
    feature_cols: Sequence[str] = FEATURES,
) -> None:
    """Train on all rows, and save the weights with the settings, the scaling and the loss before each epoch."""
    scaling = Scaling.fit(stored_features, feature_cols)
    num_rows = stored_features.count()
    num_shards = max(math.ceil(num_rows / settings.shard_size), _MIN_SHARDS)
    shard = pmod(xxhash64("subject_id"), lit(num_shards)).alias("shard")
    points = stored_features.select(shard, "subject_id", scaling.point().alias("point"))

    network = Network(len(feature_cols), settings.hidden)
    network.randomise(np.random.default_rng(settings.seed))
    weights, losses = network.weights, []
    shards = points.repartition("shard").persist()
    try:
        for epoch in range(1, settings.passes + 1 if num_rows else 0):
            weights, loss = _train_epoch(shards, weights, settings, epoch)
            losses.append(loss)
    finally:
        shards.unpersist()
    record = (*asdict(settings).values(), *scaling, losses, weights.tolist())
    model_store.write_json(
        "autoencoder",
        create_literal_df(stored_features.sparkSession, [record], _MODEL_SCHEMA),
    )


def score_with_autoencoder(features: DataFrame, model_store: Warehouse) -> DataFrame:
    """Return each person's `anomaly_score` (mean squared reconstruction error) and `top_feature` (largest error)."""
    model = model_store.read_json("autoencoder", _MODEL_SCHEMA).first()
    feature_cols = model.features
    hidden = model.hidden
    weights = model.weights

    @pandas_udf("array<double>")
    def squared_errors(points: pd.Series) -> pd.Series:
        return pd.Series(
            list(
                Network(len(feature_cols), hidden, weights).squared_errors(
                    np.stack(points)
                )
            )
        )

    errors = {name: get("errors", i) for i, name in enumerate(feature_cols)}
    return features.withColumn(
        "errors", squared_errors(Scaling.stored_in(model).point())
    ).select(
        "subject_id",
        (sum(errors.values()) / len(feature_cols)).alias("anomaly_score"),
        get_top_contribution(errors)["feature"].alias("top_feature"),
    )
