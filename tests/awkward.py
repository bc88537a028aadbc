"""Small edge-case tables for the tests. All values, including corrupted text, are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from signalsieve.schema import FEATURES, LOG_METRICS

NAN, INF = math.nan, math.inf

# In the session time zone, the next hour is skipped by the daylight saving transition.
START_TIME = datetime(2024, 3, 10, 1)

VALID_NUMBER_STRINGS = [
    "+1",
    "2.",
    ".5",
    "-3E-2",
    "1e+2",
    " 7 ",
    "007",
    "-0",
    "1e-400",
    "0." + "3" * 40,
]
NON_FINITE_STRINGS = ["NaN", "Infinity", "-Infinity", " NaN ", "1e999"]
INVALID_NUMBER_STRINGS = [
    *[
        "n/a",
        "1.2.3",
        "\u22121",
        "1d",
        "2F",
        "0x1p3",
        "inf",
        "nan",
        "+Infinity",
        "-NaN",
        "1e",
        ".",
    ],
    *[
        "-",
        "1 2",
        "\t1",
        "1\u00a0",
        "1\u2028",
        "1\x85",
        "\u0661",
        '"1"',
        "1_0",
        "e5",
        "+-1",
        "#",
    ],
]
TIMESTAMP_STRINGS = [
    *[
        "2024-02-29T23:59:59",
        " 2024-03-10T02:30:00 ",
        "2023-02-29T00:00:00",
        "2024-01-01T24:00:00",
    ],
    *[
        "2024-01-01T00:00:60",
        "2024-1-01T00:00:00",
        "2024-01-01",
        "2024-01-01 00:00:00",
        "",
        None,
    ],
    *[
        "2024-01-01T00:00:00Z",
        "0000-01-01T00:00:00",
        "RUN_TIME",
        " run_time",
        "run_time",
    ],
]


def collisions(draw: random.Random) -> pa.Table:
    rows = []
    for collision_id in [-(2**63), 2**63 - 1, 2**53, 2**53 + 1, *range(-30, 2400, 3)]:
        label = draw.choice([0.0] * 12 + [1.0] * 10 + [-0.0, None, NAN, 2.0, 0.5, INF])
        signal = 1.0 if label == 1 else 0.0
        features = {name: draw.gauss(0.4 * signal, 1) for name in FEATURES}
        features.update(
            f2=0.1,
            f3=draw.choice([0.0, -0.0, 0.0, 1.0, 2.0 - signal]),
            f4=1e4 + draw.random(),
            f5=features["f1"] * 1e-9,
            f6=round(draw.gauss(-signal, 1), 1),
        )
        batch_id = draw.choice([1, 1, 1, 2, 3, 4, 5, collision_id])
        if batch_id == 3:
            features["f7"] = None
        if batch_id == 4:
            features["f8"], label = 0.3, 1.0
        if draw.random() < 0.1:
            features[draw.choice(FEATURES)] = draw.choice([None, NAN, INF, -INF])
        if draw.random() < 0.02:
            features, label = dict.fromkeys(FEATURES), None
        if rows and draw.random() < 0.1:
            features = {name: rows[-1][name] for name in FEATURES}
        timestamp = START_TIME + timedelta(hours=draw.randrange(150))
        recorded_at = draw.choice(
            [timestamp] * 20 + [None, datetime(1969, 12, 31, 23, 59, 59)]
        )
        keys = {
            "collision_id": collision_id,
            "batch_id": batch_id,
            "recorded_at": recorded_at,
        }
        rows.append({**keys, "label": label, **features})
    return pa.Table.from_pylist(rows)


def raw_lines(draw: random.Random) -> pa.Table:
    def make_line(**overrides: str) -> str:
        fields = {"label": draw.choice(["0", "1.0", "1e0", "-0", " 1"])}
        fields.update(
            {name: f"{draw.gauss(0, 1):.4f}" for name in FEATURES}, **overrides
        )
        return ",".join(fields.values())

    edge_cases = [
        *VALID_NUMBER_STRINGS,
        *NON_FINITE_STRINGS,
        *INVALID_NUMBER_STRINGS,
        "",
        "  ",
    ]
    lines = [make_line() for _ in range(150)]
    lines += [
        make_line(**{name: field})
        for field in edge_cases
        for name in ("label", "f1", "f18")
    ]
    lines += [
        make_line(
            **{
                name: draw.choice(["", "NaN", "x", "2"])
                for name in ("label", "f2", "f10")
            }
        )
        for _ in range(30)
    ]
    lines += [
        make_line(f3="NaN", f9=""),
        make_line(f3="Infinity", f9="NaN"),
        make_line(f3="", f9="x"),
    ]
    lines += ["", "   ", "\t", ",", "," * 18, make_line() + ",", make_line() + ",x"]
    lines += [make_line()[:30], "1" + ",1" * 3000]
    lines += [
        make_line().replace(",", ";"),
        ",".join(["label", *FEATURES]),
        "größe",
        *lines[:5],
    ]
    draw.shuffle(lines)
    delivery_ids = [draw.choice([1, 1, 1, 2, 3, 4, 5, 6, 7, 9, 99]) for _ in lines]
    lines, delivery_ids = ["  ", " 1 ,2", *lines], [11, 12, *delivery_ids]
    return pa.table(
        {"line_id": range(len(lines)), "delivery_id": delivery_ids, "line_text": lines}
    )


def make_deliveries() -> pa.Table:
    rows = [
        *[(1, "a.csv", 5), (2, "b.csv", 1), (3, "c.csv", 1), (4, "ä b.csv.part", 1)],
        *[(5, "A.csv", 9), (6, "d.csv.PART", 1), (7, "a.csv", 4), (8, "b.csv", 2)],
        *[
            (9, "c.csv", 1),
            (10, "e.csv.part", 1),
            (11, "f.csv", 1),
            (12, "g.csv.gz", 1),
        ],
    ]
    ids, file_names, hours = zip(*rows)
    timestamps = [START_TIME + timedelta(hours=hour) for hour in hours]
    return pa.table(
        {"delivery_id": ids, "file_name": file_names, "delivered_at": timestamps}
    )


def predictions(draw: random.Random) -> pa.Table:
    def make_score_vector(value: float) -> list | None:
        malformed = [
            None,
            [],
            [0.5],
            [0.5, None],
            [0.5, NAN],
            [0, INF],
            [2, -1],
            [0, 1.5, 0],
        ]
        return draw.choice(malformed) if draw.random() < 0.1 else [1 - value, value]

    rows = []
    for _ in range(2500):
        run_id = draw.choice([1, 1, 1, 1, 2, 3, 4, 5])
        model = draw.choice(
            ["tree", "Tree", "logistic", "\uff5e", "\U0001f332"][: 6 - run_id]
        )
        label = draw.choice([0.0] * 6 + [1.0] * 5 + [-0.0, None, None, NAN, 2.0])
        label = {3: 1.0, 4: 0.0}.get(run_id, label)
        score = min(1.0, abs(draw.gauss(0.6 if label == 1 else 0.35, 0.2)))
        score = (
            0.5 if run_id == 5 else score if model == "logistic" else round(score, 1)
        )
        timestamp = START_TIME + timedelta(
            minutes=45 * draw.randrange(4), microseconds=draw.randrange(2)
        )
        rows.append(
            {
                "run_id": run_id,
                "model": model,
                "collision_id": draw.choice(
                    [draw.randrange(-30, 120)] * 9 + [2**53 + 1]
                ),
                "scored_at": draw.choice([timestamp] * 9 + [datetime(1960, 1, 1)]),
                "label": label,
                "prediction": draw.choice(
                    [float(score > 0.5)] * 12 + [None, 0.5, -0.0, NAN]
                ),
                "raw_prediction": make_score_vector(
                    draw.choice([-0.0, 0.0, 100 * score])
                ),
                "probability": make_score_vector(score),
            }
        )
    return pa.Table.from_pylist(rows + rows[:100])


def run_log(draw: random.Random) -> pa.Table:
    def maybe_corrupt(valid_value: str) -> str | None:
        edge_cases = [
            *VALID_NUMBER_STRINGS,
            *NON_FINITE_STRINGS,
            *INVALID_NUMBER_STRINGS,
            "0,81",
            "81%",
            "",
            " ",
            None,
        ]
        return draw.choice(edge_cases) if draw.random() < 0.15 else valid_value

    rows = []
    for entry_id in draw.sample(range(-50, 900), 500):
        accuracy = f"0.{draw.randrange(70, 80)}"
        metrics = {name: f"0.{draw.randrange(70, 90)}" for name in LOG_METRICS}
        recall = accuracy + draw.choice(["", "0005", "002"])
        metrics.update(accuracy=accuracy, weighted_recall=recall)
        valid_time = f"2024-03-{draw.randrange(10, 20)}T08:00:00"
        rows.append(
            {
                "entry_id": entry_id,
                "run_time": (
                    draw.choice(TIMESTAMP_STRINGS)
                    if draw.random() < 0.2
                    else valid_time
                ),
                "mode": draw.choice(
                    ["sample"] * 5 + ["full"] * 5 + ["FULL", "full ", "", None]
                ),
                "model": draw.choice(
                    [*"abcdef", "A", " a", 'say "hi", \\ then\nstop', None]
                ),
                "train_seconds": maybe_corrupt(str(draw.randrange(-1, 12))),
                **{name: maybe_corrupt(text) for name, text in metrics.items()},
            }
        )
    return pa.Table.from_pylist(rows)


def linear_models(draw: random.Random) -> pa.Table:
    def make_model(name: str, magnitude: float) -> dict:
        return {
            "model": name,
            "intercept": 0.2 * magnitude,
            "centers": [
                1e4 if feature == "f4" else draw.random() for feature in FEATURES
            ],
            "scales": [draw.choice([0.0, 1.0, -2.0, 0.3]) for _ in FEATURES],
            "weights": [
                magnitude * draw.choice([0, draw.gauss(0.3, 1)]) for _ in FEATURES
            ],
        }

    return pa.Table.from_pylist(
        [
            make_model('it\'s "mild"', 1),
            make_model("wild", 1e4),
            make_model("flat", 0.0),
        ]
    )


def tree_nodes(draw: random.Random) -> pa.Table:
    rows = []

    def add_subtree(tree: dict, node_no: int, depth: int) -> None:
        node = {
            "node_no": node_no,
            "feature_no": 0,
            "threshold": 0.0,
            "leaf_value": 0.0,
        }
        if depth:
            node.update(
                feature_no=draw.choice([1, 3, 6, 18]), threshold=draw.choice([0.0, 1.0])
            )
            for child, child_depth in enumerate(
                draw.sample([depth - 1, depth // 3], 2)
            ):
                add_subtree(tree, 2 * node_no + child, child_depth)
        else:
            node["leaf_value"] = (
                draw.randrange(-4 if tree["kind"] == "boosted" else 0, 5) / 4
            )
        rows.append({**tree, **node})

    model_specs = [("stump", "tree", [0]), ("deep", "tree", [12])]
    model_specs += [("woods", "forest", [0, 1, 3, 4]), ("boost", "boosted", [2, 0, 3])]
    for model, kind, depths in model_specs:
        for index, depth in enumerate(depths):
            weight = draw.choice([0.25, 1.0, 2.0])
            add_subtree(
                dict(model=model, kind=kind, tree_no=2 * index + 1, tree_weight=weight),
                1,
                depth,
            )
    draw.shuffle(rows)
    table = pa.Table.from_pylist(rows)
    return table.set_column(5, "feature_no", table["feature_no"].cast(pa.int32()))


def make_tables(seed: int = 7) -> dict[str, pa.Table]:
    rng = random.Random(seed)
    builders = (collisions, raw_lines, predictions, run_log, linear_models, tree_nodes)
    return {
        "deliveries": make_deliveries(),
        **{build.__name__: build(rng) for build in builders},
    }


def write(output_dir: Path, tables: dict[str, pa.Table]) -> str:
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
