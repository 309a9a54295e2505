"""Column functions for formatting codes and labels and for binning values."""

import math
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_LABEL = "NA"
WHITESPACE_CHARS = " \t"


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing spaces and tabs."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def pad_code(code: Column, width: int, pad: str = "") -> Column:
    """Truncate a code to `width` characters; shorter codes are left-padded only if `pad` is given."""
    return F.lpad(code, width, pad)


def label_or_missing(value: Column) -> Column:
    """Cast the value to a string, replacing null with 'NA'."""
    return F.coalesce(value.cast("string"), F.lit(MISSING_LABEL))


def join_labels(*parts: Column, separator: str = " :: ") -> Column:
    """Concatenate labels, rendering null parts as 'NA' instead of skipping them."""
    return F.concat_ws(separator, *map(label_or_missing, parts))


@dataclass(frozen=True)
class Bins:
    """Labelled bins with inclusive lower bounds and exclusive upper bounds."""

    breaks: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self):
        if not self.labels or len(self.breaks) != len(self.labels) + 1:
            raise ValueError(
                "bands need at least one label, and one more break than labels"
            )
        if any(low >= high for low, high in pairwise(self.breaks)):
            raise ValueError("breaks must rise")


def band(value: Column, bins: Bins) -> Column:
    """Return the label of the bin containing `value`, or null if it is out of range, null or NaN."""
    label = F.when(F.isnan(value) | (value < bins.breaks[0]), F.lit(None))
    for upper, bin_label in zip(bins.breaks[1:], bins.labels):
        label = label.when(
            value.isNotNull() if upper == math.inf else value < upper, bin_label
        )
    return label
