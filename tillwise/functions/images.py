"""Column functions for images stored as flat pixel arrays in row-major order from the top left."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_PIXEL_VALUE = 255


def pixels_in_range(pixels: Column) -> Column:
    """Check that every pixel is non-null and in [0, 255]. NaN fails because it sorts above every number."""
    has_null = F.array_contains(pixels, F.lit(-1).cast("float")).isNull()
    return (
        ~has_null
        & (F.array_min(pixels) >= 0)
        & (F.array_max(pixels) <= MAX_PIXEL_VALUE)
    )


def scale_pixels(pixels: Column, divisor: float = MAX_PIXEL_VALUE) -> Column:
    """Divide each pixel by `divisor` and cast it to a 32-bit float."""
    return F.transform(pixels, lambda pixel: (pixel / divisor).cast("float"))


def pixel_rows(pixels: Column, height: int, width: int) -> Column:
    """Split a single-channel image into `height` arrays of `width` pixels, raising on a size mismatch."""
    rows = F.array(*(F.slice(pixels, row * width + 1, width) for row in range(height)))
    size_error = F.raise_error(
        f"an image of {height} x {width} needs {height * width} pixels"
    )
    return F.when(F.size(pixels) == height * width, rows).when(
        pixels.isNotNull(), size_error
    )


def reshape_image(
    pixels: Column, height: int, width: int, channels_first: bool = False
) -> Column:
    """Reshape a single-channel image to (height, width, 1), or to (1, height, width) if `channels_first`."""
    rows = pixel_rows(pixels, height, width)
    if channels_first:
        return F.when(pixels.isNotNull(), F.array(rows))
    return F.transform(rows, lambda row: F.transform(row, lambda pixel: F.array(pixel)))


def crop_image(pixels: Column, width: int, rows: range, columns: range) -> Column:
    """Crop an image to the zero-based `rows` and `columns` and return a flat pixel array."""
    if columns.step != 1 or columns.start < 0 or columns.stop > width:
        raise ValueError(
            f"columns must be a consecutive range within the width of {width}"
        )
    return F.concat(
        *(
            F.slice(pixels, row * width + columns.start + 1, len(columns))
            for row in rows
        )
    )
