"""Pack token pieces into fixed-capacity training sequences."""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    least,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from epiloom.llm.frames import store, with_shuffled_offset
from epiloom.llm.packing_plan import Layout, plan_layouts

_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def pack(pieces: DataFrame, capacity: int = 1024, n_groups: int = 256) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset``, aiming to minimise the number of sequences.

    Large pieces are rounded up within ``n_groups`` groups of equal cardinality, and bin packing
    configurations are optimised for those sizes. Actual lengths then replace the rounded sizes, and small
    pieces fill the remaining space by best fit. Only the length histogram is collected to the driver. The
    size of the broadcast plan is bounded by ``capacity`` alone, and each piece is matched to its placement
    by its rank among pieces of the same length.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length``. Other columns are passed through, and existing
    ``sequence_id`` or ``offset`` columns are replaced. Duplicate rows are placed separately, and pieces of
    equal length are ordered by a hash of their ids. Empty input returns no rows. Pieces with null or zero
    length are dropped, and pieces longer than ``capacity`` raise ``ValueError``.
    """
    nonempty_pieces = pieces.drop("sequence_id", "offset").filter(col("length") > 0)
    items = store(nonempty_pieces.select("length", struct("*").alias("item")))
    length_counts = items.groupBy(least("length", lit(capacity + 1))).count()
    histogram = dict(length_counts.collect())
    if capacity + 1 in histogram:
        raise ValueError(
            f"{histogram[capacity + 1]} pieces are longer than the capacity of {capacity}"
        )
    placements = _build_placements(
        pieces.sparkSession, plan_layouts(histogram, capacity, n_groups)
    )

    ranked = with_shuffled_offset(
        items, ["length"], xxhash64("item.doc_id", "item.piece"), lit(1), "rank"
    )
    relative_rank = col("rank") - col("first_rank")
    assigned = ranked.join(broadcast(placements), "length").filter(
        (relative_rank >= 0) & (col("rank") < col("end_rank"))
    )
    return assigned.select(
        "item.*",
        (
            col("first_sequence") + call_function("div", relative_rank, col("copies"))
        ).alias("sequence_id"),
        (col("first_offset") + relative_rank % col("copies") * col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _build_placements(spark: SparkSession, layouts: list[Layout]) -> DataFrame:
    """Build a lookup table with the piece length, rank range and start position of each run in each layout."""
    rows = []
    assigned_counts = Counter()
    sequence_id = 0
    for layout in layouts:
        offset = 0
        for length, copies in layout.runs:
            first_rank = assigned_counts[length]
            assigned_counts[length] += copies * layout.count
            rows.append(
                dict(
                    zip(
                        _PLACEMENT_COLUMNS,
                        (
                            length,
                            first_rank,
                            assigned_counts[length],
                            copies,
                            sequence_id,
                            offset,
                        ),
                    )
                )
            )
            offset += copies * length
        sequence_id += layout.count
    return spark.createDataFrame(
        pa.Table.from_pylist(
            rows, pa.schema(dict.fromkeys(_PLACEMENT_COLUMNS, pa.int64()))
        )
    )
