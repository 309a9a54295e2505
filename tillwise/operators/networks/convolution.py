"""3 x 3 convolution and 2 x 2 max pooling, computed one image at a time in buffers that fit the CPU cache.

Images have shape (batch_size, height, width, channels). Like the other network operations, a convolution returns
its outputs and a backward function. That function takes the output gradients (`errors`), accumulates the gradient
of `weights` into `slopes`, and returns the input gradients if `passes_back` is set.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

KERNEL_SIZE = 3
CACHE_LINE_BYTES = 64


def convolve(
    weights: np.ndarray, slopes: np.ndarray, passes_back: bool, images: np.ndarray
) -> tuple[np.ndarray, Callable]:
    """Convolve the images with every filter, returning the feature maps and the backward function."""
    windows = _sliding_windows(images)
    filters = _aligned_copy(weights)
    outputs = _aligned_empty((*windows.shape[:3], weights.shape[1]), weights.dtype)
    for patches, output in zip(windows, outputs):
        np.matmul(_im2col(patches).T, filters, out=output.reshape(-1, weights.shape[1]))
    return outputs, partial(_conv_backward, weights, slopes, passes_back, images)


def convolve_and_pool(
    weights: np.ndarray, slopes: np.ndarray, passes_back: bool, images: np.ndarray
) -> tuple[np.ndarray, Callable]:
    """Apply a fused convolution and 2 x 2 max pool, holding only one image's unpooled feature maps at a time."""
    windows = _sliding_windows(images)
    batch_size, height, width = windows.shape[:3]
    windows_by_corner = windows.reshape(
        batch_size, height // 2, 2, width // 2, 2, *windows.shape[3:]
    )
    windows_by_corner = np.moveaxis(windows_by_corner, (2, 4), (1, 2))
    filters = _aligned_copy(weights)
    patches = _aligned_empty(windows_by_corner.shape[3:], weights.dtype)
    patch_rows = patches.reshape(height // 2, width // 2, -1)
    outputs = _aligned_empty(
        (batch_size, height // 2, width // 2, weights.shape[1]), weights.dtype
    )
    corners = _aligned_empty((2, 2, *outputs.shape[1:]), weights.dtype)
    upper, lower = corners
    upper_max_masks = np.empty((batch_size, *upper.shape), bool)
    left_max_masks = np.empty(outputs.shape, bool)
    for image_idx in range(batch_size):
        for corner in (0, 0), (0, 1), (1, 0), (1, 1):
            patches[:] = windows_by_corner[image_idx, *corner]
            np.matmul(patch_rows, filters, out=corners[corner])
        np.greater_equal(upper, lower, out=upper_max_masks[image_idx])
        left, right = np.maximum(upper, lower, out=upper)
        np.greater_equal(left, right, out=left_max_masks[image_idx])
        np.maximum(left, right, out=outputs[image_idx])

    def unpool_gradients(errors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each image's gradients routed to the max positions. The next image overwrites the yielded buffer."""
        unpooled = _aligned_empty(
            (height // 2, 2, width // 2, 2, weights.shape[1]), weights.dtype
        )
        for grad_output, upper_is_max, left_is_max in zip(
            errors, upper_max_masks, left_max_masks
        ):
            np.subtract(
                grad_output,
                np.multiply(grad_output, left_is_max, out=lower[0]),
                out=lower[1],
            )
            np.subtract(lower, np.multiply(lower, upper_is_max, out=upper), out=lower)
            unpooled[:] = corners.transpose(2, 0, 3, 1, 4)
            yield unpooled.reshape(height, width, -1)

    return outputs, lambda errors: _conv_backward(
        weights, slopes, passes_back, images, unpool_gradients(errors)
    )


def _conv_backward(
    weights: np.ndarray,
    slopes: np.ndarray,
    passes_back: bool,
    images: np.ndarray,
    errors: Iterable[np.ndarray],
) -> np.ndarray | None:
    """Backpropagate each image's `errors`, accumulating into `slopes`. Return input gradients if `passes_back`."""
    _, height, width, channels = images.shape
    compute_weight_gradient = _make_weight_gradient_fn(images, weights.dtype)
    weights_by_offset = _aligned_copy(weights.reshape(KERNEL_SIZE**2, channels, -1).mT)
    # Zero-pad each kernel offset's gradient to the image width so it can be added as one contiguous slice.
    padded_grad = _aligned_copy(
        np.zeros((height - KERNEL_SIZE + 1, width, channels), weights.dtype)
    )
    unpadded_grad = padded_grad[:, : 1 - KERNEL_SIZE]
    flat_grad = padded_grad.ravel()[: (1 - KERNEL_SIZE) * channels]
    grad_inputs = _aligned_empty(images.shape, weights.dtype) if passes_back else None
    for image_idx, grad_output in enumerate(errors):
        slopes += compute_weight_gradient(image_idx, grad_output)
        if not passes_back:
            continue
        grad_input = grad_inputs[image_idx].ravel()
        grad_input[:] = 0
        for offset, offset_weights in enumerate(weights_by_offset):
            row, column = divmod(offset, KERNEL_SIZE)
            start = (row * width + column) * channels
            np.matmul(grad_output, offset_weights, out=unpadded_grad)
            grad_input[start : start + len(flat_grad)] += flat_grad
    return grad_inputs


def _make_weight_gradient_fn(
    images: np.ndarray, dtype: np.dtype
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Return a function that computes the weight gradient from an image's index and its output gradient."""
    _, height, _, channels = images.shape
    if channels == 1:
        windows = _sliding_windows(images)
        return lambda image_idx, grad: _im2col(windows[image_idx]) @ grad.reshape(
            -1, grad.shape[-1]
        )

    # Three copies of an image, shifted one column apart, cover the upper and lower halves of all nine kernel offsets.
    shifted_images = sliding_window_view(images, KERNEL_SIZE, axis=2).transpose(
        0, 4, 1, 2, 3
    )
    shifted_buffer = _aligned_empty(shifted_images.shape[1:], dtype)
    row_windows = sliding_window_view(
        shifted_buffer, height - KERNEL_SIZE + 1, axis=1
    ).transpose(1, 0, 4, 2, 3)
    halves = row_windows.reshape(KERNEL_SIZE, KERNEL_SIZE, 2, -1, channels).transpose(
        2, 0, 1, 4, 3
    )

    def compute_weight_gradient(image_idx: int, grad: np.ndarray) -> np.ndarray:
        shifted_buffer[:] = shifted_images[image_idx]
        upper, lower = halves @ grad.reshape(2, 1, 1, -1, grad.shape[-1])
        return (upper + lower).reshape(-1, grad.shape[-1])

    return compute_weight_gradient


def _sliding_windows(images: np.ndarray) -> np.ndarray:
    """Return a view of all patches, with shape (batch_size, output_height, output_width, 3, 3, channels)."""
    return sliding_window_view(
        images, (KERNEL_SIZE, KERNEL_SIZE), axis=(1, 2)
    ).transpose(0, 1, 2, 4, 5, 3)


def _im2col(patches: np.ndarray) -> np.ndarray:
    """Arrange one image's patches as matrix columns, copying in the order with the longest contiguous runs."""
    height, width, *_, channels = patches.shape
    if channels == 1:
        return patches.transpose(2, 3, 4, 0, 1).reshape(-1, height * width)
    return patches.reshape(height * width, -1).T


def _aligned_empty(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate an uninitialized, cache-line-aligned array. Alignment makes small matrix products much faster."""
    num_bytes = math.prod(shape) * dtype.itemsize
    buffer = np.empty(num_bytes + CACHE_LINE_BYTES, np.uint8)
    start = -buffer.ctypes.data % CACHE_LINE_BYTES
    return buffer[start : start + num_bytes].view(dtype).reshape(shape)


def _aligned_copy(values: np.ndarray) -> np.ndarray:
    copy = _aligned_empty(values.shape, values.dtype)
    copy[:] = values
    return copy
