"""Text expressions: basket-line tokenising, label folding and number text."""

from __future__ import annotations

import math
import re
import sys
import unicodedata
from decimal import Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The vectorised helpers below run in Python workers; shipping this module's
# code with them means executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_line_end(line: Column | str) -> Column:
    """Drop one trailing carriage return, left over from CRLF line ends."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def basket_body(line: Column | str) -> Column:
    """The part of a raw basket line that holds items: before the first tab."""
    return F.substring_index(strip_line_end(line), "\t", 1)


def basket_tokens(line: Column | str) -> Column:
    """Split a raw basket line into its item labels, exactly as written.

    Everything from the first tab on is ignored.  Splitting follows the
    comma-split rule of the basket text format: trailing empty tokens vanish,
    leading and inner ones stay as the item ''.  A blank line is [''] and a line
    of only commas is [].  Labels are kept byte for byte: no trimming, case
    folding or Unicode normalisation.
    """
    body = basket_body(line)
    stripped = F.regexp_replace(body, r",+\z", "")
    return (
        F.when(body == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, ",", -1))
    )


_SPACES = re.compile(r"\s+")


def fold_label(label: str) -> str:
    """Fold the spelling variants of one label: NFC, lower case, single blanks."""
    text = unicodedata.normalize("NFC", label).lower()
    return _SPACES.sub(" ", text.strip())


@F.pandas_udf(StringType())
def normalize_labels(labels: pd.Series) -> pd.Series:
    """Vectorised :func:`fold_label`; nulls stay null."""
    return labels.map(lambda v: None if v is None else fold_label(v))


def java_text(value: float) -> str:
    """Shortest text that reads back as ``value``, in Java's Double.toString style.

    Java writes plain decimals for magnitudes in [1e-3, 1e7) and computerised
    scientific notation otherwise, always with a digit after the point:
    ``1.0``, ``0.5``, ``0.6666666666666666``, ``1.0E-4``, ``1.0E7``.
    """
    if math.isnan(value):
        return "NaN"
    if math.isinf(value):
        return "Infinity" if value > 0 else "-Infinity"
    if value == 0:
        return "-0.0" if math.copysign(1.0, value) < 0 else "0.0"
    sign, digit_tuple, exponent = Decimal(repr(value)).as_tuple()
    digits = "".join(map(str, digit_tuple)).rstrip("0") or "0"
    exponent += len(digit_tuple) - len(digits)
    scientific = len(digits) - 1 + exponent
    prefix = "-" if sign else ""
    if -3 <= scientific < 7:
        point = len(digits) + exponent
        if exponent >= 0:
            whole, frac = digits + "0" * exponent, "0"
        elif point > 0:
            whole, frac = digits[:point], digits[point:]
        else:
            whole, frac = "0", "0" * (-point) + digits
        return f"{prefix}{whole}.{frac or '0'}"
    return f"{prefix}{digits[0]}.{digits[1:] or '0'}E{scientific}"


@F.pandas_udf(StringType())
def java_double_text(values: pd.Series) -> pd.Series:
    """Vectorised :func:`java_text`; nulls stay null."""
    return values.map(lambda v: None if pd.isna(v) else java_text(float(v)))
