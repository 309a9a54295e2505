"""Tests for neural network gradients, dropout, memory usage, persistence and scoring."""

import math
import tracemalloc
from collections.abc import Callable
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from tillwise.operators.networks import layers, scoring
from tillwise.operators.networks.layers import (
    Architecture,
    Network,
    initialize_network,
    gradient,
    predict,
)
from tillwise.operators.networks.scoring import (
    load_network,
    make_scoring_udf,
    network_to_df,
)
from tillwise.operators.networks.sensitivity import compute_feature_sensitivity
from tillwise.plans.credit import model

DENSE = Architecture((3,), hidden=(16, 8), dropout=(0.0, 0.2, 0.1))
CONVOLUTIONAL = Architecture(
    (8, 10, 2), hidden=(5,), dropout=(0.25, 0.5), outputs=3, filters=(3, 4), divisor=2
)


def make_random_case(
    shape: Architecture, rows: int = 30
) -> tuple[Network, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(3)
    network = Network(shape, rng.normal(0, 0.3, shape.size))
    return (
        network,
        rng.normal(size=(rows, shape.width)),
        rng.integers(0, max(shape.outputs, 2), rows),
    )


def mean_loss(outputs: np.ndarray, labels: np.ndarray) -> float:
    class_probs = outputs if outputs.shape[1] > 1 else np.hstack([1 - outputs, outputs])
    return -np.log(class_probs[np.arange(len(labels)), labels]).mean()


def measure_peak_memory(func: Callable[[], object]) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("shape", [DENSE, CONVOLUTIONAL])
def test_gradients_match_finite_differences(shape):
    network, inputs, labels = make_random_case(shape)
    inputs[0] = 1
    steps = 1e-6 * np.eye(shape.size)
    loss_plus, loss_minus = (
        np.array(
            [
                mean_loss(predict(Network(shape, perturbed), inputs), labels)
                for perturbed in network.parameters + step
            ]
        )
        for step in (steps, -steps)
    )
    np.testing.assert_allclose(
        gradient(network, inputs, labels, None),
        (loss_plus - loss_minus) / 2e-6,
        atol=1e-6,
    )


@pytest.mark.parametrize(
    ("channels", "filters"), [(1, (3,)), (2, (3,)), (1, (3, 4)), (1, (1, 2, 3))]
)
def test_conv_gradients_match_finite_differences_with_pooling_ties(channels, filters):
    shape = replace(CONVOLUTIONAL, input_shape=(12, 10, channels), filters=filters)
    network, inputs, labels = make_random_case(shape, rows=3)
    inputs[0, : 8 * 10 * channels] = 0
    steps = 1e-6 * np.eye(shape.size)
    loss_plus, loss_minus = (
        np.array(
            [
                mean_loss(predict(Network(shape, perturbed), inputs), labels)
                for perturbed in network.parameters + step
            ]
        )
        for step in (steps, -steps)
    )
    np.testing.assert_allclose(
        gradient(network, inputs, labels, None),
        (loss_plus - loss_minus) / 2e-6,
        atol=1e-6,
    )


def test_pooling_does_not_materialize_all_feature_maps():
    shape = Architecture((26, 26, 1), hidden=(), dropout=(0.0,), filters=(64,))
    network, inputs, labels = make_random_case(shape, rows=shape.block_rows)
    feature_map_bytes = shape.block_rows * 24 * 24 * 64 * inputs.itemsize
    assert measure_peak_memory(lambda: predict(network, inputs)) < feature_map_bytes
    assert (
        measure_peak_memory(lambda: gradient(network, inputs, labels, None))
        < feature_map_bytes
    )


def test_dropout_zeroes_units_at_configured_rate_and_rescales_the_rest():
    shape = Architecture((1,), hidden=(4000,), dropout=(0.0, 0.4))
    parameters = np.zeros(shape.size)
    (_, hidden_biases), (output_weights, _) = shape.layers(parameters)
    hidden_biases[:], output_weights[:] = 1, 1e-12
    grads = gradient(
        Network(shape, parameters),
        np.zeros((1, 1)),
        np.zeros(1, int),
        np.random.default_rng(0),
    )
    (_, bias_grads), (weight_grads, _) = shape.layers(grads)
    assert (weight_grads == 0).mean() == pytest.approx(0.4, abs=0.03)
    assert weight_grads.max() == pytest.approx(0.5 / 0.6)
    np.testing.assert_allclose(bias_grads, 1e-12 * weight_grads[:, 0])


def test_dropout_preserves_relu_mask_without_copying_activations():
    shape = Architecture((3,), hidden=(2000,), dropout=(0.0, 0.4))
    network, inputs, labels = make_random_case(shape, rows=100)
    (hidden_weights, hidden_biases), (output_weights, output_biases) = shape.layers(
        network.parameters
    )
    keep_mask = np.random.default_rng(0).random((100, 2000), np.float32) >= 0.4
    hidden = np.maximum(inputs @ hidden_weights + hidden_biases, 0) * keep_mask / 0.6
    error = (
        1 / (1 + np.exp(-hidden @ output_weights - output_biases)) - labels[:, None]
    ) / 100

    (hidden_grads, _), (output_grads, _) = shape.layers(
        gradient(network, inputs, labels, np.random.default_rng(0))
    )
    np.testing.assert_allclose(output_grads, hidden.T @ error, atol=1e-9)
    np.testing.assert_allclose(
        hidden_grads,
        inputs.T @ (error @ output_weights.T * (hidden > 0) / 0.6),
        atol=1e-9,
    )
    assert (
        measure_peak_memory(
            lambda: gradient(network, inputs, labels, np.random.default_rng(0))
        )
        < 3.5 * hidden.nbytes
    )


@pytest.mark.parametrize(
    "busy", [[], [0], [599], [3, 255, 256, 511, 512], list(range(0, 600, 2))]
)
def test_backward_pass_skips_inactive_units(busy):
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(20, 600))
    inputs = rng.normal(size=(256, 20))
    error = np.zeros((256, 600))
    error[-1, busy] = rng.normal(size=len(busy))
    weight_grads = np.ones_like(weights)
    expected = error @ weights.T
    _, backward = layers._dense_forward(weights, weight_grads, True, inputs)
    weights[:, error[-1] == 0] = np.nan
    np.testing.assert_allclose(backward(error), expected, atol=1e-12)
    np.testing.assert_allclose(weight_grads, 1 + inputs.T @ error, atol=1e-12)


@pytest.mark.parametrize("shape", [replace(DENSE, hidden=(512, 64)), CONVOLUTIONAL])
def test_predictions_are_bitwise_identical_across_batch_positions(shape):
    network, inputs, _ = make_random_case(shape, rows=1)
    assert (
        predict(network, inputs.repeat(701, axis=0)) == predict(network, inputs)
    ).all()


def test_load_network_requires_matching_name_and_architecture(spark):
    network = initialize_network(CONVOLUTIONAL, seed=1)
    network_df = network_to_df(spark, network, "mine").orderBy(F.rand(1))
    np.testing.assert_array_equal(
        load_network(network_df, "mine", CONVOLUTIONAL).parameters, network.parameters
    )
    for name, shape in (
        ("other", CONVOLUTIONAL),
        ("mine", replace(CONVOLUTIONAL, input_shape=(8, 8, 2))),
    ):
        with pytest.raises(ValueError, match="does not have the layers"):
            load_network(network_df, name, shape)


def test_large_batch_is_scored_in_chunks(table, spark, monkeypatch):
    def predict_with_row_limit(network, inputs):
        if len(inputs) > 256:
            raise MemoryError(f"{len(inputs)} rows at once")
        return predict(network, inputs)

    monkeypatch.setattr(scoring, "predict", predict_with_row_limit)
    network, inputs, _ = make_random_case(CONVOLUTIONAL, rows=1500)
    df = table(
        "id int, x array<double>",
        *((key, x if key % 7 else None) for key, x in enumerate(inputs.tolist())),
    )
    expected = [
        (key, output if key % 7 else None)
        for key, output in enumerate(predict(network, inputs).tolist())
    ]
    assert_rows_equal(
        df.repartition(1).select("id", make_scoring_udf(spark, network)("x")), expected
    )


def test_feature_sensitivity_matches_hand_computed_values(table):
    network = Network(
        Architecture((3,), hidden=(), dropout=(0.0,)), np.array([2.0, -1.0, 0.0, 0.0])
    )
    ranking_df = compute_feature_sensitivity(
        table("feature string, slot int", ("c", 2), ("a", 0), ("b", 1)), network
    )
    expected = [("a", 0.761594, 1), ("b", 0.462117, 2), ("c", 0.0, 3)]
    assert_rows_equal(
        ranking_df.select("variavel", "amp_prob", "ranking"), expected, tolerance=1e-6
    )
