"""Exponential smoothing, a recurrence that window frames cannot express."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def exponential_moving_average(series: Column | str, alpha: float) -> Column:
    """Compute the EMA of an array with smoothing factor ``alpha``, seeded with the first element."""

    @arrow_udf("array<double>")
    def ema_udf(arrays: pa.Array) -> pa.Array:
        values = arrays.flatten().to_numpy(zero_copy_only=False, writable=True)
        lengths = arrays.value_lengths().fill_null(0).to_numpy()
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        # Vectorize each step across all arrays in the batch.
        for step in range(1, lengths.max(initial=0)):
            indices = offsets[:-1][lengths > step] + step
            values[indices] = values[indices - 1] + alpha * (
                values[indices] - values[indices - 1]
            )
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))

    return ema_udf(series)
