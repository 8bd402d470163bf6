"""Small edge-case input tables. All data, including the corrupted text, is synthetic."""

import itertools
import random
from collections.abc import Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.helpers import arrow_table
from tritally.arguments import MAX_LONG, MIN_LONG
from tritally.sources.tables import SCHEMAS, table_path

# Covers both 64-bit limits, collisions modulo 8191 and adjacent values that are equal as doubles.
EDGE_CASE_INTEGERS = [
    MIN_LONG,
    MAX_LONG,
    -8191,
    -5,
    -1,
    0,
    1,
    2,
    8191,
    8193,
    2**55,
    2**55 + 1,
]
BATCH_IDS = [MIN_LONG, -3, 0, 1, 2, 7, 2**20, 2**20 + 1, 2**62, 2**62 + 1, MAX_LONG]

INVALID_INTEGERS = [
    "",
    " ",
    "-",
    "+-3",
    "- 3",
    "1.0",
    "1.",
    "1e3",
    "7L",
    "0x1f",
    "1_000",
    "4 5",
    "4\t5",
    "NULL",
    "9223372036854775808",
    "-9223372036854775809",
    "9" * 5000,
    "\ufeff7",
    "\u22127",
    "\u0667",
    "7\u00a0",
    "7\u2028",
    "7\x85",
    "7\x00",
    "\x1c7",
]


def _random_integer_format(value: int, rng: random.Random) -> str:
    """Format an integer as a valid string with random plus sign, zero padding and whitespace."""
    sign = "-" if value < 0 else rng.choice(["", "", "+"])
    zeros = rng.choice(["", "", "", "0" * 30])
    prefix, suffix = rng.choices(["", "", "", " ", "\t", "\r", "\n", "\x0b\x0c"], k=2)
    return f"{prefix}{sign}{zeros}{abs(value)}{suffix}"


def _edges(count: int, rng: random.Random) -> list[tuple]:
    """Generate a dense graph with a hub in a third of the rows, duplicates and null endpoints."""
    vertices = EDGE_CASE_INTEGERS + list(range(10, 50))
    edges = [tuple(rng.choices(vertices, k=2)) for _ in range(count)]
    edges += [(MAX_LONG, rng.choice(vertices)) for _ in range(count // 2)]
    edges += [(1, 0)] * (count // 4) + [
        (None, 1),
        (2, None),
        (None, None),
        (77, 77),
        (88, None),
    ]
    rng.shuffle(edges)
    return edges


def _random_item(rng: random.Random) -> int:
    """Return a hot key a third of the time, otherwise an edge-case, boundary or long-tail value."""
    near_limit = 2_000_000_000 + rng.randrange(-1, 2)
    return rng.choice(
        [
            7,
            7,
            rng.choice(EDGE_CASE_INTEGERS),
            near_limit,
            rng.randrange(40),
            rng.randrange(10**5),
        ]
    )


def _generate_edge_lines(rng: random.Random) -> list[tuple]:
    def generate_valid_lines(count):
        non_null_edges = (edge for edge in _edges(count, rng) if None not in edge)
        return [
            f"{_random_integer_format(u, rng)},{_random_integer_format(v, rng)}"
            for u, v in non_null_edges
        ]

    invalid_lines = [
        None,
        "",
        " \t",
        ",",
        "1,2,3",
        "1,2,",
        "1\t2",
        "1\uff0c2",
        "src,dst",
        "# note",
        "1\n,2,",
    ]
    invalid_lines += [f"{text},1" for text in INVALID_INTEGERS] + [
        f"1,{text}" for text in INVALID_INTEGERS
    ]
    files = {
        "clean.txt": generate_valid_lines(250),
        "Clean.txt": generate_valid_lines(100)
        + invalid_lines
        + generate_valid_lines(100),
        "clean.txt ": ["1,2", "2,3", "3,4"],
        "équipe 1.txt": ["1,2"],
        "loops.txt": ["5,5"],
        "": invalid_lines,
    }
    file_lines = ((name, line) for name, content in files.items() for line in content)
    return [(line_id, *row) for line_id, row in enumerate(file_lines, start=-5)]


def _generate_feed(rng: random.Random) -> list[tuple]:
    """Generate messages timestamped around the epoch, some on window boundaries or redelivered."""
    start = datetime(1969, 12, 31, 23, 59, 20, tzinfo=UTC)
    feed = []
    for message_id in range(1500):
        batch_index = rng.choice([4, 4, 4, 4, *range(len(BATCH_IDS))])
        seconds = 9 * batch_index - rng.choice([0, 0, 1, 5, rng.uniform(0, 45)])
        sent_at = rng.choice([start + timedelta(seconds=seconds)] * 30 + [None])
        item = rng.choice([_random_item(rng)] * 30 + [None])
        port = rng.choice([1, 1, 2, -3])
        feed += [
            (message_id, port, BATCH_IDS[batch_index], sent_at, item)
        ] * rng.choice([1, 1, 1, 3])
        if batch_index + 1 < len(BATCH_IDS) and rng.random() < 0.2:
            redelivery_batch_id = rng.choice(BATCH_IDS[batch_index + 1 :])
            feed.append(
                (
                    message_id,
                    port,
                    redelivery_batch_id,
                    None,
                    rng.choice([item, item, _random_item(rng)]),
                )
            )
    # Ports with no items, a single item, only out-of-range items, and all item counts tied.
    edge_cases = [
        (4, None),
        (5, 9),
        (6, -1),
        (6, -2),
        *((8, 10**6 + n) for n in range(40)),
    ]
    return feed + [
        (2000 + n, port, 0, start, item) for n, (port, item) in enumerate(edge_cases)
    ]


def awkward() -> dict[str, list[tuple]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    rng = random.Random(7)

    def random_token():
        return (
            rng.choice(INVALID_INTEGERS)
            if rng.random() < 0.1
            else _random_integer_format(_random_item(rng), rng)
        )

    def assign_ids(lines):
        return [
            (line_id, rng.choice(BATCH_IDS), line) for line_id, line in enumerate(lines)
        ]

    ranges = [
        (2, 2_000_000_000),
        (7, 7),
        (7, 30),
        (MIN_LONG, MAX_LONG),
        (2**55 + 1, 2**56),
    ]
    ranges += [(9, 3), (None, 5), (5, None), (10**7, 10**8)]
    requests = itertools.product([1, 4, 8, 99, None], ranges, [1, 13, 10**6, 0, None])
    vertices = EDGE_CASE_INTEGERS + list(range(12, 60))
    part_keys = [*EDGE_CASE_INTEGERS, *range(10, 200), None]
    return {
        "edge_lines": _generate_edge_lines(rng),
        "graph_edges": _edges(300, rng)
        + [(n, n + 1) for n in range(100, 140)]
        + [(-70, -71)],
        "edge_arrivals": [(rng.choice(BATCH_IDS), *edge) for edge in _edges(400, rng)]
        + [(50, 3, 3), (51, None, 3), (52, 0, 1)],
        "vertex_draws": [
            (vertex, rng.randrange(1, 8191), rng.randrange(8191)) for vertex in vertices
        ],
        "item_lines": assign_ids(
            [None, *INVALID_INTEGERS, *(random_token() for _ in range(900))]
        ),
        "packed_lines": assign_ids(
            [
                None,
                "",
                *(
                    " ".join(random_token() for _ in range(size))
                    for size in [1, 2, 9, 30, 400] * 3
                ),
            ]
        ),
        "item_feed": _generate_feed(rng),
        "item_probes": list(
            enumerate([None, None, *(_random_item(rng) for _ in range(200))])
        ),
        "range_requests": [
            (n, port, *bounds, k) for n, (port, bounds, k) in enumerate(requests)
        ],
        # Skewed key: most line items belong to a single order.
        "lineitem": [
            (rng.choice([0, 0, n // 12]), rng.choice(part_keys)) for n in range(500)
        ],
    }


def write(output_dir: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write each table as two Parquet part files. Tables not in ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        path = Path(table_path(str(output_dir), name))
        path.mkdir()
        for part in range(2):
            rows = tables.get(name, [])[part::2]
            pq.write_table(arrow_table(rows, schema), path / f"part-{part}.parquet")
    return str(output_dir)
