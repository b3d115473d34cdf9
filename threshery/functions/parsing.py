"""Strict parsing of strings to typed values. A plain cast would accept ``1d`` as a number."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, IntegralType, NumericType

from threshery.functions.numeric import is_floating

BOOLEAN_PATTERN = r"(?i)\A(?:true|false)\z"
INTEGER_PATTERN = r"\A *+[+-]?+\d++ *+\z"
NUMBER_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d{1,4})?+ *+\z"


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string column as ``data_type``, returning null if malformed or out of range.

    Spaces around numbers are ignored, and excess decimal places round half away from zero.
    """
    if isinstance(data_type, BooleanType):
        text = F.when(text.rlike(BOOLEAN_PATTERN), text)
    elif isinstance(data_type, IntegralType):
        text = F.when(text.rlike(INTEGER_PATTERN), text)
    elif isinstance(data_type, NumericType):
        text = F.when(text.rlike(NUMBER_PATTERN), text)
    value = text.try_cast(data_type)
    if is_floating(data_type):
        # Overflow casts to infinity. Unlike a conditional, nullif parses the string only once.
        value = F.nullif(F.nullif(value, F.lit(math.inf)), F.lit(-math.inf))
    return value
