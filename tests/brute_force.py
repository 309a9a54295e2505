"""Brute-force, in-memory reference implementations for logic that cannot be expressed in SQL."""

import struct
import zlib

import numpy as np
import pyarrow.parquet as pq

from tillwise.sources.tables import get_table_path


def load_layers(
    data_dir: str, network_name: str
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Load the weights (one row per neuron) and biases for each layer of a saved network."""
    weights_pdf = pq.read_table(get_table_path(data_dir, "net_weights")).to_pandas()
    layers = (
        weights_pdf[weights_pdf.net == network_name]
        .sort_values("neuron")
        .groupby("layer")
    )
    return [
        (np.stack(layer.weights).astype(float), layer.bias.to_numpy(float))
        for _, layer in layers
    ]


def predict_default_probability(layers: list, features: np.ndarray) -> np.ndarray:
    """Return the credit network's predicted default probability for each feature vector."""
    for weights, biases in layers[:-1]:
        features = np.maximum(features @ weights.T + biases, 0)
    return 1 / (1 + np.exp(-(features @ layers[-1][0].T + layers[-1][1])[:, 0]))


def predict_digit_probabilities(layers: list, pixels: list[float]) -> np.ndarray:
    """Return the digit network's ten class probabilities for one image, using explicit convolution loops."""
    activations = np.reshape(pixels, (28, 28, 1)) / 255
    for weights, biases in layers[:2]:
        offsets = range(len(activations) - 2)
        convolved = [
            [
                weights @ activations[r : r + 3, c : c + 3].ravel() + biases
                for c in offsets
            ]
            for r in offsets
        ]
        activations = np.maximum(convolved, 0)
    pooled = [
        activations[r : r + 2, c : c + 2].max(axis=(0, 1))
        for r in range(0, 24, 2)
        for c in range(0, 24, 2)
    ]
    hidden = np.maximum(layers[2][0] @ np.ravel(pooled) + layers[2][1], 0)
    exp_logits = np.exp(layers[3][0] @ hidden + layers[3][1])
    return exp_logits / exp_logits.sum()


def decode_png_greyscale(content: bytes) -> np.ndarray | None:
    """Decode an 8-bit PNG to greyscale byte by byte. Return None if it is truncated or fails a CRC check."""
    chunks, pos = {}, 8
    while b"IEND" not in chunks:
        end = pos + 8 + int.from_bytes(content[pos : pos + 4])
        if content[1:4] != b"PNG" or content[end : end + 4] != zlib.crc32(
            content[pos + 4 : end]
        ).to_bytes(4):
            return None
        chunks[content[pos + 4 : pos + 8]] = (
            chunks.get(content[pos + 4 : pos + 8], b"") + content[pos + 8 : end]
        )
        pos = end + 4
    width, height, _, colour_type = struct.unpack_from(">IIBB", chunks[b"IHDR"])
    data = iter(zlib.decompress(chunks[b"IDAT"]))
    channels = [1, 3, 2, 4][colour_type // 2]
    image = np.zeros((height + 1, width + 1, channels), int)
    for row in range(height):
        filter_type = next(data)
        for col, channel in np.ndindex(width, image.shape[2]):
            (up_left, up), (left, _) = image[
                row : row + 2, col : col + 2, channel
            ].tolist()
            paeth = min(
                (left, up, up_left), key=lambda value: abs(left + up - up_left - value)
            )
            image[row + 1, col + 1, channel] = (
                next(data) + (0, left, up, (left + up) // 2, paeth)[filter_type]
            ) % 256
    grey = (
        image[..., :3] @ [0.299, 0.587, 0.114] if image.shape[2] > 2 else image[..., 0]
    )
    return grey[1:, 1:].astype(np.float32)


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise squared Euclidean distances."""
    return np.square(points[:, None] - other_points).sum(axis=2)


def classical_scaling(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return classical MDS eigenvalues and coordinates via double centring. The sign of each axis is arbitrary."""
    centring = np.eye(len(points)) - 1 / len(points)
    eigenvalues, eigenvectors = np.linalg.eigh(
        -centring @ squared_distances(points, points) @ centring / 2
    )
    return eigenvalues[::-1], (eigenvectors * np.sqrt(np.abs(eigenvalues)))[:, ::-1]


def best_kmeans_cost(points: np.ndarray, k: int, n_init: int = 50) -> float:
    """Return the lowest within-cluster sum of squares from Lloyd's algorithm seeded with random distinct points."""
    rng = np.random.default_rng(k)
    unique_points = np.unique(points, axis=0)
    costs = []
    for _ in range(n_init):
        centroids = rng.permutation(unique_points)[:k]
        cost = np.inf
        while (distances := squared_distances(points, centroids)).min(
            axis=1
        ).sum() < cost:
            cost, assignments = distances.min(axis=1).sum(), distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in np.unique(assignments)
                ]
            )
        costs.append(cost)
    return min(costs)


def roc_auc(rows: list[tuple[int | None, float]]) -> float:
    """Compute ROC AUC as the fraction of default/non-default pairs ranked correctly, with ties counting as half."""
    positives, negatives = (
        np.array([score for label, score in rows if label == target])
        for target in (1, 0)
    )
    return float((np.sign(positives[:, None] - negatives).mean() + 1) / 2)
