"""Partition files so that one shuffle serves all joins on the measurement key and the window over adjacent rows.

A non-skewed file goes to one task. A skewed file is split by ``id_state`` into overlapping slices: each extends on
both sides up to a measurement that is known to exist, so it contains the neighbours of all its own rows.
A file's slices are assigned to tasks round-robin, so no task gets two of them before every task has one.
Split points come from a sample, which affects only load balancing and never the results.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from itertools import groupby, pairwise
from operator import and_, attrgetter

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count_if,
    expr,
    floor,
    lit,
    mode,
    rand,
    struct,
    when,
)

from doorstep.columns import MEASUREMENT_KEY_COLUMNS
from doorstep.functions.draws import SEED, uniform
from doorstep.operators.ordering import build_adjacent_columns, with_adjacent_rows
from doorstep.operators.skew import get_shuffle_partitions
from doorstep.sources.tables import estimated_bytes, create_small_dataframe

# Minimum stored input size per slice. Inputs too small for SLICES_PER_TASK slices are not sampled.
MIN_SLICE_BYTES_SETTING = "spark.doorstep.minSliceBytes"
DEFAULT_MIN_SLICE_BYTES = 256 * 1024

# Files smaller than a slice are hash-partitioned, so the load is best balanced when each task gets many.
SLICES_PER_TASK = 64

# Bounds the sample size and the number of split points collected and broadcast, regardless of table size.
MAX_SLICES = 50_000
_SAMPLES_PER_SLICE = 200

# A file is unsplittable if a range of more than this many slices has no valid split point. When MAX_SLICES forces
# larger slices, the limit is lowered, down to the smallest gap that can be distinguished from sampling noise.
_LARGEST_LUMP, _SMALLEST_LUMP = 8, 2

SLICE = "_slice"
TASK = "_task"
BORROWED = "_borrowed"

# The columns added by ``SlicePlan.deal``.
PLACEMENT_COLUMNS = (SLICE, TASK, BORROWED)


def union_measurement_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the measurement keys of all rows in the tables, tagging each with its ``table_name``."""
    key_dfs = (
        df.selectExpr(*MEASUREMENT_KEY_COLUMNS, f"'{name}' AS table_name")
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, key_dfs)


@dataclass(frozen=True)
class SlicePlan:
    """The split points for skewed files.

    Attributes:
        cuts: Per file, ascending pairs of existing measurements: the end of a slice and the end of its overlap.
        lumpy: Skewed files that cannot be split evenly. They fall back to slower, general-purpose methods.
        owners: The skewed measurement keys of unsplittable files, each mapped to the table with most of its rows.
    """

    cuts: Mapping[int, Sequence[tuple[int, int]]] = field(default_factory=dict)
    lumpy: Sequence[int] = ()
    owners: Mapping[tuple[int, int], str] = field(default_factory=dict)

    @property
    def key(self) -> list[str]:
        """The columns on which the output of ``deal`` can be joined or grouped without another shuffle."""
        return ["id_file", SLICE, TASK] if self.cuts else ["id_file"]

    def deal(self, df: DataFrame) -> DataFrame:
        """Partition the rows, excluding unsplittable files. Overlap rows get an extra copy flagged as BORROWED."""
        if self.lumpy:
            df = df.filter(~col("id_file").isin(*self.lumpy))
        if not self.cuts:
            return self._to_tasks(df.selectExpr("*", f"false AS {BORROWED}"))
        search_exprs = _build_slice_search_exprs(max(map(len, self.cuts.values())))
        first_slice = (
            "if(id_state <= get(_reaches, _below_0 - 1), _below_0 - 1, _below_0)"
        )
        last_slice = "if(id_state = get(_ends, _below_0), _below_0 + 1, _below_0)"
        is_overlap = f"(id_state <= get(_ends, {SLICE} - 1) OR id_state > get(_ends, {SLICE})) IS TRUE"
        # Drop the search columns at the explode: a filter on one would be pushed down and triple in size at each step.
        return self._to_tasks(
            self._with_cuts(df)
            .selectExpr("*", *search_exprs)
            .selectExpr(
                *_quote_column_names(df),
                "_ends",
                f"explode(sequence({first_slice}, {last_slice})) AS {SLICE}",
            )
            .selectExpr(*_quote_column_names(df), SLICE, f"{is_overlap} AS {BORROWED}")
        )

    def deal_files(self, files_df: DataFrame) -> DataFrame:
        """Return the distinct ``key`` of every slice of these files, co-partitioned with the output of ``deal``."""
        files_df = files_df.select("id_file")
        if self.cuts:
            all_slices_expr = (
                f"explode(sequence(0, zeroifnull(array_size(_ends)))) AS {SLICE}"
            )
            files_df = self._with_cuts(files_df).selectExpr("id_file", all_slices_expr)
        return self._to_tasks(files_df).distinct()

    def of_lumpy_files(self, df: DataFrame) -> DataFrame:
        """Return the rows of unsplittable files, which ``deal`` excludes."""
        return df.filter(col("id_file").isin(*self.lumpy))

    def _to_tasks(self, df: DataFrame) -> DataFrame:
        if not self.cuts:
            return df.repartition("id_file")
        num_partitions = get_shuffle_partitions(df.sparkSession)
        round_robin_id = expr(
            f"int(pmod(bigint(hash(id_file)) + {SLICE}, {num_partitions}))"
        )
        return df.withColumn(TASK, round_robin_id).repartitionById(num_partitions, TASK)

    def _with_cuts(self, df: DataFrame) -> DataFrame:
        split_rows = (
            (file_id, *zip(*split_points, strict=True))
            for file_id, split_points in self.cuts.items()
        )
        schema = "id_file bigint, _ends array<bigint>, _reaches array<bigint>"
        return df.join(
            broadcast(create_small_dataframe(df.sparkSession, split_rows, schema)),
            "id_file",
            "left",
        )


def _build_slice_search_exprs(max_split_points: int) -> list[str]:
    """Build a binary search over ``_ends``, one bit per column. The last, ``_below_0``, is the row's own slice index.

    Unrolling the search keeps it in whole-stage codegen, which a loop using ``aggregate`` would not.
    """
    num_bits = max_split_points.bit_length()
    exprs = [f"0 AS _below_{num_bits}"]
    for bit in reversed(range(num_bits)):
        current = f"_below_{bit + 1}"
        candidate = f"_below_{bit + 1} + {2**bit}"
        exprs.append(
            f"if(get(_ends, {candidate} - 1) < id_state, {candidate}, {current}) AS _below_{bit}"
        )
    return exprs


def _quote_column_names(df: DataFrame) -> list[str]:
    return [f"`{name}`" for name in df.columns]


def _estimate_slice_ranges(
    keys_df: DataFrame, required: Sequence[str], rows_per_slice: float
) -> list[Row]:
    """Collect one row per slice-sized range of each file, except its first, so at most about MAX_SLICES rows.

    Each row holds the range's index in the file (``number``), its first valid split point (``cut``), and a skewed
    key that fills a slice on its own (``heap``), if any.
    """
    fraction = min(1.0, _SAMPLES_PER_SLICE / rows_per_slice)
    slice_weight = rows_per_slice * fraction
    # Sampling by row estimates the row distribution. Sampling by key selects the same measurements in every table.
    sample_df = keys_df.withColumn("drawn", rand(SEED) < fraction).filter(
        col("drawn") | (uniform("cut") < fraction)
    )
    presence_checks = (bool_or(col("table_name") == name) for name in required)
    measurements_df = sample_df.groupBy(*MEASUREMENT_KEY_COLUMNS).agg(
        count_if("drawn").alias("weight"),
        mode("table_name").alias("owner"),
        when(reduce(and_, presence_checks, lit(True)), col("id_state")).alias("end"),
    )
    # This window runs over the sample only, whose size is bounded by MAX_SLICES.
    file_window = Window.partitionBy("id_file").orderBy("id_state")
    range_index = floor(F.sum("weight").over(file_window) / slice_weight)
    return (
        measurements_df.withColumns(
            {
                "number": range_index,
                "reach": expr("lead(end) IGNORE NULLS").over(file_window),
            }
        )
        .filter("number > 0")
        .groupBy("id_file", "number")
        .agg(
            F.min(when(col("end") < col("reach"), struct("end", "reach"))).alias("cut"),
            F.min(
                when(col("weight") > slice_weight, struct("id_state", "owner"))
            ).alias("heap"),
        )
        .collect()
    )


def plan_slices(
    tables: Mapping[str, DataFrame],
    required: Sequence[str],
    unfiltered_dfs: Sequence[DataFrame] = (),
) -> SlicePlan:
    """Choose split points for tables with measurement keys. A measurement exists if all ``required`` tables have it.

    If the tables are filtered, also pass ``unfiltered_dfs``. Slices are then sized from the row counts in their
    Parquet footers, without scanning the data.
    """
    spark = next(iter(tables.values())).sparkSession
    min_bytes = int(
        spark.conf.get(MIN_SLICE_BYTES_SETTING, str(DEFAULT_MIN_SLICE_BYTES))
    )
    max_slices_by_size = sum(map(estimated_bytes, tables.values())) // min_bytes
    if max_slices_by_size < SLICES_PER_TASK:
        return SlicePlan()
    target_slices = min(
        max_slices_by_size, SLICES_PER_TASK * get_shuffle_partitions(spark)
    )
    num_slices = min(target_slices, MAX_SLICES)
    max_split_gap = max(_SMALLEST_LUMP, _LARGEST_LUMP * num_slices // target_slices)
    total_rows = reduce(
        DataFrame.union,
        (df.selectExpr("1") for df in unfiltered_dfs or tables.values()),
    ).count()
    sampled_ranges = _estimate_slice_ranges(
        union_measurement_keys(tables), required, max(1.0, total_rows / num_slices)
    )

    split_points = {}
    unsplittable_files = []
    owners = {}
    sorted_ranges = sorted(sampled_ranges, key=attrgetter("id_file", "number"))
    for file_id, group in groupby(sorted_ranges, key=attrgetter("id_file")):
        file_ranges = list(group)
        splittable_ranges = [row for row in file_ranges if row.cut]
        bounds = [
            0,
            *(row.number for row in splittable_ranges),
            file_ranges[-1].number + 1,
        ]
        if max(upper - lower for lower, upper in pairwise(bounds)) > max_split_gap:
            unsplittable_files.append(file_id)
            owners |= {
                (file_id, row.heap.id_state): row.heap.owner
                for row in file_ranges
                if row.heap
            }
        elif splittable_ranges:
            split_points[file_id] = [tuple(row.cut) for row in splittable_ranges]
    return SlicePlan(split_points, unsplittable_files, owners)


def find_skewed_files(tables: Mapping[str, DataFrame]) -> list[int]:
    """Return the IDs of files that have too many rows across the tables for a single task."""
    plan = plan_slices(tables, required=())
    return [*plan.cuts, *plan.lumpy]


@dataclass(frozen=True)
class Traces:
    """Measurements prepared for lag/lead lookups: partitioned rows (``dealt``) and unsplittable files (``lumpy``)."""

    slices: SlicePlan
    dealt: DataFrame
    lumpy: DataFrame | None = None
    with_places: bool = False

    @classmethod
    def of(cls, measurements: "DataFrame | Traces") -> "Traces":
        """Partition a measurements table, or return an existing ``Traces`` as is. Planning scans the keys twice."""
        if isinstance(measurements, Traces):
            return measurements
        plan = plan_slices({"measurements": measurements}, ["measurements"])
        return cls(
            plan,
            plan.deal(measurements),
            plan.of_lumpy_files(measurements) if plan.lumpy else None,
        )

    def numbered(self) -> "Traces":
        """Return a copy that adds TRACE_POSITION with the adjacent rows. Nothing else distinguishes duplicates later."""
        return replace(self, with_places=True)

    def rows(self) -> DataFrame:
        """Return the measurements as a plain DataFrame."""
        non_overlap_df = _drop_overlap_rows(self.dealt)
        return (
            non_overlap_df
            if self.lumpy is None
            else non_overlap_df.unionByName(self.lumpy)
        )

    def with_adjacent_rows(
        self, order_by: Sequence[str], value_cols: Sequence[str]
    ) -> DataFrame:
        """Add the columns from ``build_adjacent_columns`` per file. ``order_by`` must begin with ``id_state``."""
        partition_index = (
            (col(SLICE) if self.slices.cuts else lit(0)) if self.with_places else None
        )
        non_overlap_df = _drop_overlap_rows(
            self.dealt.withColumns(
                build_adjacent_columns(
                    self.slices.key, order_by, value_cols, partition_index
                )
            )
        )
        if self.lumpy is None:
            return non_overlap_df
        return non_overlap_df.unionByName(
            with_adjacent_rows(
                self.lumpy, "id_file", order_by, value_cols, self.with_places
            )
        )


def _drop_overlap_rows(partitioned_df: DataFrame) -> DataFrame:
    return partitioned_df.filter(f"NOT {BORROWED}").drop(*PLACEMENT_COLUMNS)
