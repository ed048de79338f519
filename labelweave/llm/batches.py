"""Smaller slices of the batches that Spark hands to Python, for long texts."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa


def sliced(batches: Iterator[pd.DataFrame], rows: int = 500) -> Iterator[pd.DataFrame]:
    """The same rows in frames of at most ``rows``.

    At the end, memory that Arrow holds for further batches goes back to the system: idle workers keep it otherwise.
    """
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at : at + rows]
    pa.default_memory_pool().release_unused()
