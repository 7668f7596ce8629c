"""Python user-defined functions (UDFs) for logic that built-in functions cannot express."""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from keyfold.values import python_values


class UnserializableFunctionError(TypeError):
    """Raised when a function captures state that cannot be serialized, such as a lock, open file or session."""


def check_serializable(*functions: Callable) -> None:
    """Raise `UnserializableFunctionError` if a function cannot be pickled, instead of failing mid-job."""
    for function in functions:
        try:
            cloudpickle.dumps(function)
        except Exception as error:
            name = getattr(function, "__qualname__", repr(function))
            raise UnserializableFunctionError(
                f"{name} cannot be sent to workers ({error}). A method captures its whole object: "
                "copy the values it needs into local variables and capture those."
            ) from error


def user_function(
    function: Callable,
    return_type: DataType | str,
    *,
    vectorized: bool = False,
    skip_nulls: bool = True,
) -> Callable[..., Column]:
    """Wrap ``function`` in an Arrow UDF for use as a predicate, mapper or sort key.

    Rows are sent to Python in Arrow batches. A ``vectorized`` function is called once per batch with a pandas Series
    for each argument; otherwise it is called per row with Python values. By default, a row with any null argument
    returns null without calling the function. With ``skip_nulls=False`` every row is passed, with nulls as None or in
    Arrow-backed Series, which avoid coercing integers to floats.
    """
    check_serializable(function)
    spark_type = (
        DataType.fromDDL(return_type) if isinstance(return_type, str) else return_type
    )
    arrow_type = to_arrow_type(spark_type)

    def apply(*arguments: pa.Array) -> pa.Array:
        if not vectorized:
            return pa.array(
                list(map(function, *map(python_values, arguments))), arrow_type
            )
        types_mapper = None if skip_nulls else pd.ArrowDtype
        return pa.array(
            function(
                *[
                    argument.to_pandas(types_mapper=types_mapper)
                    for argument in arguments
                ]
            ),
            arrow_type,
        )

    def apply_to_non_null_rows(*arguments: pa.Array) -> pa.Array:
        valid_mask = reduce(pc.and_, [argument.is_valid() for argument in arguments])
        if valid_mask.true_count == 0:
            return pa.nulls(len(valid_mask), arrow_type)
        results = apply(*[argument.filter(valid_mask) for argument in arguments])
        valid_mask = valid_mask.to_numpy(zero_copy_only=False)
        return results.take(pa.array(np.cumsum(valid_mask) - 1, mask=~valid_mask))

    return arrow_udf(apply_to_non_null_rows if skip_nulls else apply, spark_type)
