"""Small synthetic test tables, including intentionally malformed rows."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from flowsieve.layout import FEATURE_COLUMNS, N_FEATURES
from flowsieve.sources import tables

BASE_TIMESTAMP = datetime(2025, 3, 3, tzinfo=UTC)
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
EDGE_CASE_CLASSES = [
    None,
    "",
    " ",
    "Normal",
    "normal ",
    "probe",
    "異常",
    "\U0001f6a8",
    "～",
    "it's",
]
VALID_NUMBERS = ["+3", ".5", "7.", "007", "1.2E+03", " 4 ", "-0", "1e-999", "-.5e1"]
INVALID_NUMBERS = [
    *[
        "",
        " ",
        "NaN",
        "Infinity",
        "-inf",
        "1e999",
        "1f",
        "1d",
        "0x1p3",
        "1_0",
        "\t1",
        "1 ",
    ],
    *[
        "１２",
        "1 2",
        ".",
        "+",
        "e5",
        "1e",
        "--1",
        "1.2.3",
        '"1"',
        "null",
        "1 ",
        "\x001",
    ],
]

_TABLES = {
    table.name: table
    for table in vars(tables).values()
    if isinstance(table, tables.Table)
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    columns = [column.split() for column in _TABLES[table_name].columns.split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write every table to the folder. Tables with no rows provided are written empty."""
    for table_name in _TABLES:
        write_rows(
            folder / f"{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(folder)


def features(rng: random.Random, anomalous: bool) -> list[float]:
    """Generate features: 0, 4 and 22 predict the label, 7 duplicates 4, and 19 and 20 are constant."""
    values = [float(rng.randrange(4)) for _ in range(N_FEATURES)]
    values[0] = rng.gauss(2.0 * anomalous, 1)
    values[1] = rng.choice([0.0, -0.0, 1.0])
    values[4] = values[7] = float(int(rng.lognormvariate(5 - 2 * anomalous, 1)))
    values[19], values[20] = 0.0, 0.1
    values[22] = float(rng.randrange(3) + 2 * anomalous)
    return values


def make_record(
    record_id: int, values: list, class_name: str | None, **extra_fields
) -> dict:
    return {"record_id": record_id, "class_name": class_name, **extra_fields} | dict(
        zip(FEATURE_COLUMNS, values)
    )


def line(values: list, class_name: str) -> str:
    return ",".join([*map(str, values), class_name])


def make_line_rows(lines: list[str]) -> list[dict]:
    return [
        {"line_id": 3 * index, "file_name": f"in/{'aAb'[index % 3]}.csv", "line": text}
        for index, text in enumerate(lines)
    ]


def make_valid_lines(count: int, seed: int = 0) -> list[str]:
    """Generate valid CSV lines with a 3:2 ratio of normal to anomalous records."""
    rng = random.Random(seed)
    anomaly_flags = [index % 5 < 2 for index in range(count)]
    return [
        line(features(rng, flag), "anomaly" if flag else "normal")
        for flag in anomaly_flags
    ]


def make_edge_case_lines() -> list[str]:
    """Generate CSV lines covering valid edge cases and every type of validation error."""
    ones = ["1"] * N_FEATURES
    lines = [
        "",
        "   ",
        "\t",
        ",",
        "," * 41,
        "1,2",
        ";".join([*ones, "normal"]),
        ",".join(ones),
    ]
    lines += [line(ones, "normal,"), line(ones, "normal,x"), line(ones, "normal") * 600]
    lines += [
        line(FEATURE_COLUMNS, "class"),
        line(ones, '"a,b"'),
        "#" + line(ones, "normal"),
    ]
    lines += [line(ones, name) for name in EDGE_CASE_CLASSES if name is not None]
    for index, field in enumerate(VALID_NUMBERS + INVALID_NUMBERS):
        lines.append(line([*ones[:index], field, *ones[index + 1 :]], "normal"))
        lines.append(line([*ones[:-2], field, field], ""))
    return lines


def _generate_traffic(rng: random.Random, count: int) -> list[tuple[list, str | None]]:
    """Generate (features, class) pairs; about a third share one vector with conflicting classes."""
    duplicate_features = features(rng, True)
    traffic = []
    for _ in range(count):
        anomalous = rng.random() < 0.4
        values = features(rng, anomalous)
        if rng.random() < 1 / 3:
            values = list(duplicate_features)
            anomalous = rng.random() < 0.9
        if rng.random() < 0.1:
            values[rng.choice([0, 5, 39, 40])] = rng.choice(NON_FINITE_VALUES)
        default_class = "anomaly" if anomalous else "normal"
        traffic.append(
            (
                values,
                rng.choice(EDGE_CASE_CLASSES) if rng.random() < 0.1 else default_class,
            )
        )
    return traffic


def _origin(rng: random.Random, days: int) -> dict:
    captured_at = BASE_TIMESTAMP + timedelta(minutes=30 * rng.randrange(48 * days))
    before_boundary = captured_at - timedelta(microseconds=1)
    return {
        "sensor_id": rng.choice([None, 1, 1, 2, 3]),
        "captured_at": rng.choice([None, *[before_boundary, captured_at] * 5]),
    }


def make_records(count: int = 600) -> list[dict]:
    rng = random.Random(1)
    return [
        make_record(2 * index, values, class_name, **_origin(rng, 21))
        for index, (values, class_name) in enumerate(_generate_traffic(rng, count))
    ]


def make_messages(count: int = 400) -> list[dict]:
    """Generate messages, appending a duplicate of every fourth one to simulate redelivery."""
    rng = random.Random(2)
    malformed = [(values, "anomaly") for values in (None, [], [1.0] * 40, [1.0] * 42)]
    traffic = [
        *_generate_traffic(rng, count),
        *malformed,
        (features(rng, True), "never seen"),
    ]
    messages = [
        {
            "message_id": message_id,
            "features": values,
            "class_name": name,
            "received_at": BASE_TIMESTAMP,
        }
        | _origin(rng, 1)
        for message_id, (values, name) in enumerate(traffic)
    ]
    return messages + messages[::4]


def make_scores(count: int = 150) -> list[dict]:
    """Generate score runs: well-spread, tied, narrow, constant, inverted, test-only and single-label."""
    rng = random.Random(3)
    score_transforms = {
        1: lambda x: x,
        2: lambda x: int(4 * x + 0.5) / 4,
        3: lambda x: 0.5 + (x - 0.5) * 1e-9,
        4: lambda x: 0.5,
        5: lambda x: 1 - x,
        6: lambda x: x,
        7: lambda x: x,
        8: lambda x: x,
    }
    rows = []
    for run_id, transform in score_transforms.items():
        for _ in range(count):
            label = {7: 0, 8: 1}.get(run_id, rng.randrange(2))
            rows.append(
                {
                    "run_id": run_id,
                    "side": "test" if run_id == 6 or rng.random() < 0.4 else "train",
                    "record_id": rng.choice([None, 0, *[rng.randrange(1500)] * 4]),
                    "label": float(label),
                    "score": transform(
                        min(1.0, max(0.0, rng.gauss(0.35 + 0.3 * label, 0.3)))
                    ),
                }
            )
    invalid_rows = [
        rows[0] | {"score": score} for score in [*NON_FINITE_VALUES, -1.0, 1.01]
    ]
    invalid_rows += [
        rows[0] | {"run_id": 9, "label": label} for label in [None, 0.5, 2.0, math.nan]
    ]
    return rows + rows[::5] + invalid_rows


def make_model_tables() -> dict[str, list[dict]]:
    """Build logistic models with typical, extreme, zero and no weights, and trees of depth 0, 1 and 10."""
    models = [(1, -1.25, 0.4), (2, 3.0, 1.0), (3, 0.0, 0.5), (4, -2.0, 0.0)]
    weights = [
        (1, 0, 1.5),
        (1, 4, -0.001),
        (1, 40, 0.0),
        (2, 0, 1e6),
        (3, 5, 0.0),
        (99, 0, 1.0),
    ]
    nodes = [(1, 1, None, None, 1)]
    nodes += [(2, 1, 22, 2.0, 0), (2, 2, None, None, 0), (2, 3, None, None, 1)]
    for depth in range(10):
        feature, threshold = [(0, 4.0 - depth / 2), (4, 300.0), (19, 0.0)][depth % 3]
        nodes.append((3, 2**depth, feature, threshold, depth % 2))
        nodes.append((3, 2 * 2**depth + 1, None, None, 1))
    nodes.append((3, 2**10, None, None, 0))
    node_columns = ("tree_id", "node_no", "feature", "threshold", "prediction")
    return {
        "logistic_models": [
            dict(zip(("model_id", "intercept", "threshold"), m)) for m in models
        ],
        "logistic_weights": [
            dict(zip(("model_id", "feature", "weight"), w)) for w in weights
        ],
        "tree_nodes": [dict(zip(node_columns, node)) for node in nodes],
    }


def make_edge_case_tables() -> dict[str, list[dict]]:
    return make_model_tables() | {
        "connections": make_records(),
        "connection_lines": make_line_rows(
            make_valid_lines(300) + 2 * make_edge_case_lines()
        ),
        "connection_feed": make_messages(),
        "score_log": make_scores(),
    }


def make_single_label_tables() -> dict[str, list[dict]]:
    return make_model_tables() | {
        "connections": [row for row in make_records() if row["class_name"] == "normal"],
        "connection_lines": make_line_rows(
            [text for text in make_valid_lines(50) if "normal" in text]
        ),
        "connection_feed": [
            row for row in make_messages() if row["class_name"] == "normal"
        ],
        "score_log": [row for row in make_scores() if row["label"] == 0],
    }
