"""Corpus statistics in a table of hashed counters whose size is independent of the corpus."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chatpulse.llm.arrays import build_list_array, lengths_to_offsets, iter_text_slices

MAX_COUNTER_BITS = 24

_STRIPE_SIZE = 1024
_STRIPES_SCHEMA = "stripe bigint, slots array<smallint>, counts array<bigint>"


def count_over_texts(
    texts_df: DataFrame, bits: int, update_fn: Callable[[np.ndarray, pa.Array], None]
) -> np.ndarray:
    """Aggregate `2**bits` counters over a text column.

    Each task computes partial counts with `update_fn(counters, texts)`, which increments the
    counters in place. Non-zero counters are then grouped into stripes, shuffled by stripe and
    summed, so the driver collects only one copy of the merged result.
    """
    if not 8 <= bits <= MAX_COUNTER_BITS:
        raise ValueError(
            f"a table must have between 2**8 and 2**{MAX_COUNTER_BITS} counters"
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(2**bits, np.int64)
        for batch in batches:
            for chunk in iter_text_slices(batch.column(0)):
                update_fn(counters, batch.column(0)[chunk])
        yield _to_stripes(counters)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _to_stripes(_sum_stripes(batches, bits))

    partial_counts_df = texts_df.mapInArrow(count_partition, _STRIPES_SCHEMA)
    merged_df = partial_counts_df.repartition("stripe").mapInArrow(
        merge_counts, _STRIPES_SCHEMA
    )
    return _sum_stripes(merged_df.toArrow().to_batches(), bits)


def _to_stripes(counters: np.ndarray) -> pa.RecordBatch:
    slots = np.flatnonzero(counters)
    stripes, sizes = np.unique(slots // _STRIPE_SIZE, return_counts=True)
    offsets = lengths_to_offsets(sizes)
    return pa.record_batch(
        {
            "stripe": stripes,
            "slots": build_list_array(offsets, (slots % _STRIPE_SIZE).astype(np.int16)),
            "counts": build_list_array(offsets, counters[slots]),
        }
    )


def _sum_stripes(batches: Iterator[pa.RecordBatch], bits: int) -> np.ndarray:
    counters = np.zeros(2**bits, np.int64)
    for batch in batches:
        starts = np.repeat(
            batch["stripe"].to_numpy() * _STRIPE_SIZE, batch["slots"].value_lengths()
        )
        slots, counts = (
            batch[name].flatten().to_numpy() for name in ("slots", "counts")
        )
        np.add.at(counters, starts + slots, counts)
    return counters
