"""Generate a copy of the input tables with edge-case rows added. All added values are synthetic."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from doorstep.ml.forests import FOREST_TABLE
from doorstep.ml.networks import NETWORK_TABLE
from doorstep.sources import layouts

_ID_COLUMNS = ("id", "id_file", "id_state")

_EDGE_CASE_VALUES = {
    pa.float64(): [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -1.0,
        90.0,
        -180.0,
        99_999.9,
        100_000.0,
    ],
    pa.int32(): [None, 0, -1, 99, 4_000, -4_000],
    pa.int64(): [
        None,
        0,
        -500,
        -1_499,
        1_500,
        1_711_846_799_500,
        32_503_679_999_500,
        2**62,
        -(2**62),
    ],
    pa.bool_(): [None, True, False],
    pa.string(): [
        None,
        "",
        " LTE",
        "gps",
        "UNKNOWN",
        "ＳＴＩＬＬ",
        "😀",
        'a "quoted"\nline',
        "METRO",
        "2024-02-30 10:00:00",
    ],
}


def _add_edge_case_rows(table: pa.Table, rng: random.Random) -> pa.Table:
    rows = table.to_pylist()
    non_id_fields = [field for field in table.schema if field.name not in _ID_COLUMNS]
    extra_rows = []
    for row in rng.sample(rows, len(rows) // 10):
        overrides = {
            field.name: rng.choice(_EDGE_CASE_VALUES[field.type])
            for field in non_id_fields
            if rng.random() < 0.3
        }
        extra_rows += [row | overrides] * rng.choice([1, 1, 2])
    extra_rows.append(rows[0] | dict.fromkeys(field.name for field in non_id_fields))
    return pa.Table.from_pylist(
        rng.sample(rows + extra_rows, len(rows + extra_rows)), table.schema
    )


def _corrupt_tree_nodes(table: pa.Table, rng: random.Random) -> pa.Table:
    corruptions = [
        {"threshold": None},
        {"threshold": math.nan},
        {"feature": None},
        {"feature": "Speed"},
    ]
    nodes = [
        node | rng.choice(corruptions) if rng.random() < 0.03 else node
        for node in table.to_pylist()
    ]
    orphan_node = nodes[0] | {"model": "zz_rootless", "node": 2}
    return pa.Table.from_pylist(
        [orphan_node, *(node for node in nodes if rng.random() > 0.03)], table.schema
    )


def write_edge_case_copy(source_dir: Path, target_dir: Path) -> None:
    """Copy every input table from ``source_dir`` to ``target_dir``, injecting edge cases deterministically."""
    rng = random.Random(7)
    for name in (
        *layouts.TELEMETRY,
        *layouts.LABELLED_TABLES,
        FOREST_TABLE,
        NETWORK_TABLE,
    ):
        table = pq.read_table(source_dir / f"{name}.parquet")
        if name == FOREST_TABLE:
            table = _corrupt_tree_nodes(table, rng)
        elif name not in ("upload_files", NETWORK_TABLE):
            table = _add_edge_case_rows(table, rng)
        pq.write_table(table, target_dir / f"{name}.parquet")
