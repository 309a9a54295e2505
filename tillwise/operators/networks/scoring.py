"""Network serialization (one row per neuron or filter), loading and scoring."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.blocks import from_matrix, to_matrix
from tillwise.operators.networks.layers import Architecture, Network, predict
from tillwise.sources.tables import SCHEMAS, create_local_dataframe

# Maximum number of input blocks, each of `block_rows` rows, upcast to float64 at a time.
BLOCKS_AT_ONCE = 8


def network_to_df(spark: SparkSession, network: Network, name: str) -> DataFrame:
    """Serialize a network to a DataFrame, numbering layers from 1 and neurons from 0."""
    rows = (
        (
            f"{name}/{layer}/{neuron}",
            name,
            layer,
            neuron,
            float(bias),
            weights[:, neuron].copy(),
        )
        for layer, (weights, biases) in enumerate(
            network.architecture.layers(network.parameters), 1
        )
        for neuron, bias in enumerate(biases)
    )
    return create_local_dataframe(spark, rows, SCHEMAS["net_weights"])


def load_network(df: DataFrame, name: str, architecture: Architecture) -> Network:
    """Load the saved network `name`. It must match `architecture`, which also bounds how much data is collected."""
    shapes = architecture.layer_shapes
    expected_keys = [
        (layer, neuron)
        for layer, (_, count) in enumerate(shapes, 1)
        for neuron in range(count)
    ]
    size_matches = F.size("weights") == F.get(
        F.lit([fan_in for fan_in, _ in shapes]), F.col("layer") - 1
    )
    weights_df = df.filter(F.col("net") == name).select(
        "layer", "neuron", "bias", F.when(size_matches, F.col("weights"))
    )
    table = (
        weights_df.limit(len(expected_keys) + 1)
        .toArrow()
        .sort_by([("layer", "ascending"), ("neuron", "ascending")])
    )
    layer_numbers, neuron_numbers, all_biases, all_weights = table.columns
    if (
        list(zip(layer_numbers.to_pylist(), neuron_numbers.to_pylist()))
        != expected_keys
        or all_weights.null_count
    ):
        raise ValueError(
            f"the saved network {name!r} does not have the layers {shapes}"
        )

    parameters = np.empty(architecture.size, np.float32)
    start = 0
    for weights, biases in architecture.layers(parameters):
        weights[:] = to_matrix(all_weights.slice(start, len(biases)), len(weights)).T
        biases[:] = all_biases.slice(start, len(biases))
        start += len(biases)
    return Network(architecture, parameters)


def make_scoring_udf(
    spark: SparkSession, network: Network
) -> Callable[[Column], Column]:
    """Return a UDF that maps input vectors to arrays of probabilities, and null inputs to null.

    The weights are broadcast once. Scoring runs in float64 and also works on streaming DataFrames.
    """
    arch = network.architecture
    broadcast_parameters = spark.sparkContext.broadcast(network.parameters)

    @F.arrow_udf("array<double>")
    def probabilities(inputs: pa.Array) -> pa.Array:
        network_f64 = Network(arch, broadcast_parameters.value.astype(np.float64))
        outputs = np.zeros((len(inputs), arch.outputs))
        chunk_size = BLOCKS_AT_ONCE * arch.block_rows
        for start in range(0, len(inputs), chunk_size):
            rows = inputs.slice(start, chunk_size)
            outputs[start + np.flatnonzero(rows.is_valid())] = predict(
                network_f64, to_matrix(rows.drop_null(), arch.width)
            )
        return from_matrix(outputs, inputs.is_null())

    return probabilities
