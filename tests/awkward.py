"""Generators for small tables covering as many edge cases as their schemas allow.

All data is synthetic, including the malformed responses and log lines.
"""

import json
import random
from datetime import datetime, timedelta

from hazeline.columns import FEATURES, MEASURES, METRICS
from hazeline.queries.inputs import AS_OF
from hazeline.sources.providers import AIR_KEYS, FEED_KEYS, WEATHER_KEYS
from tests.building import make_response, make_reading

NAN = float("nan")
MODEL_NAMES = (
    "ridge",
    "gradient_boosting",
    "random_forest",
    "Ridge",
    "lARGE_boost_2",
    "",
)
EDGE_AQI = (None, -1, 0, 50, 51, 100, 130, 150, 151, 200, 201, 300, 301, 500, 501, 999)
EDGE_VALUES = (
    None,
    NAN,
    0.0,
    -5.0,
    0.25,
    2.675,
    4.95,
    12.0,
    12.05,
    35.45,
    50.05,
    500.4,
    500.5,
)
NON_NUMERIC_VALUES = (None, "", "n/a", "12", True, [1], {"v": 1})
MALFORMED_BODIES = (
    None,
    "",
    "null",
    "[]",
    "{}",
    "<html>\n</html>",
    '{"current": {}}',
    '{"data": 1}',
)


def tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "stations": _generate_stations(),
        "readings": _generate_readings(rng),
        "air_polls": _polls(
            rng, lambda: {"current": _generate_values(rng, AIR_KEYS.values())}
        ),
        "weather_polls": _polls(
            rng, lambda: {"current": _generate_values(rng, WEATHER_KEYS.values())}
        ),
        "feed_polls": _polls(rng, lambda: _generate_feed_payload(rng)),
        "air_history": _generate_history_requests(rng, AIR_KEYS.values()),
        "weather_history": _generate_history_requests(rng, WEATHER_KEYS.values()),
        "served_models": served_models(rng),
        "model_archive": [
            _generate_model_version(rng, version_id) for version_id in range(120)
        ],
        "predictions": [
            _generate_prediction(rng, prediction_id) for prediction_id in range(150)
        ],
        "alert_logs": [_generate_alert_log(rng, log_id) for log_id in range(25)],
    }


def served_models(rng: random.Random) -> list[dict]:
    """Generate a linear model and a tree ensemble that use a reordered subset of the features."""
    feature_names = [
        "aqi_lag_1h",
        "hour",
        "temperature",
        "aqi_change_6h",
        "aqi_rolling_mean_6h",
    ]
    common_fields = {
        "trained_at": AS_OF,
        "metrics": {},
        "feature_names": feature_names,
        "scaler_mean": [120.0, 12.0, 30.0, 0.0, 120.0],
        "scaler_scale": [80.0, 6.0, 20.0, 60.0, 40.0],
        "intercept": 100.0,
    }
    nodes = []
    for tree_no, depth in ((4, 0), (9, 3), (2, 7)):
        _generate_subtree(rng, nodes, tree_no, 0, depth, len(feature_names))
    rng.shuffle(nodes)
    linear_fields = {
        "coefficients": [70.0, 1.0, -9.0, 4.0, 8.0],
        "tree_weight": 0.0,
        "nodes": [],
    }
    tree_fields = {"coefficients": [], "tree_weight": 0.7, "nodes": nodes}
    return [
        {"model_name": "line", "is_best": False, **common_fields, **linear_fields},
        {"model_name": "odd/trees", "is_best": True, **common_fields, **tree_fields},
    ]


def _generate_subtree(rng, nodes, tree_no, node_no, depth, num_features) -> int:
    node = {"tree_no": tree_no, "node_no": node_no}
    nodes.append(node)
    if depth == 0 or (node_no and rng.random() < 0.25):
        node |= {"leaf_value": rng.uniform(-90, 90), "cover": rng.randint(1, 40)}
    else:
        left, right = 2 * node_no + 2, 2 * node_no + 1
        node |= {
            "feature_no": rng.randrange(num_features),
            "left_no": left,
            "right_no": right,
        }
        node["threshold"] = rng.choice([-1.0, -0.5, 0.0, 0.5, 1.0])
        child_covers = [
            _generate_subtree(rng, nodes, tree_no, n, depth - 1, num_features)
            for n in (left, right)
        ]
        node["cover"] = sum(child_covers)
    return node["cover"]


def _generate_stations() -> list[dict]:
    feeds = {1: "@a", 2: None, 3: "", 4: "geo:1;2", 5: "GEO:1;2", 6: " ", 40: "@silent"}
    return [
        {
            "station_id": n,
            "station_name": f" Ünï {n}",
            "feed": feed,
            "latitude": n if n > 2 else None,
        }
        for n, feed in feeds.items()
    ]


def _generate_readings(rng: random.Random) -> list[dict]:
    def generate_reading(station_id: int, ts: datetime | None) -> dict:
        values = {
            name: rng.choice(EDGE_VALUES) if rng.random() < 0.15 else rng.uniform(1, 70)
            for name in MEASURES
        }
        aqi = rng.choice(EDGE_AQI) if rng.random() < 0.2 else rng.randint(20, 220)
        source = rng.choice([None, "", "grid", "Grid", "grid ", "feed", "ｆ", "𝔣"])
        return make_reading(
            0, ts, station_id=station_id, aqi=aqi, data_source=source, **values
        )

    def hours_ago(hours: float) -> datetime:
        return AS_OF - timedelta(hours=hours)

    boundary_times = (
        AS_OF,
        datetime(2024, 12, 1),
        datetime(2024, 11, 1),
        datetime(2024, 3, 10, 2, 30),
    )
    null_values = dict.fromkeys(("aqi", *MEASURES))
    rows = [
        *(generate_reading(1, hours_ago(rng.uniform(-3, 150))) for _ in range(700)),
        *(generate_reading(1, hours_ago(70)) for _ in range(250)),
        *(generate_reading(2, hours_ago(n)) | {"so2": None} for n in range(140)),
        *(generate_reading(3, hours_ago(37 * n)) for n in range(90)),
        *(
            make_reading(0, hours_ago(n), station_id=4, pm25=0.1, aqi=150)
            for n in range(130)
        ),
        *(generate_reading(5, hours_ago(n)) | null_values for n in range(3)),
        *(generate_reading(n, None) for n in (1, 2, 6)),
        *(
            generate_reading(7, ts + timedelta(microseconds=n))
            for ts in boundary_times
            for n in (-1, 0, 1)
        ),
        generate_reading(8, hours_ago(4000)) | {"aqi": 0},
        *(
            generate_reading(9, hours_ago(n)) | (null_values if n > 1 else {})
            for n in range(4)
        ),
    ]
    rows += rng.sample(rows, 60)
    rng.shuffle(rows)
    return [row | {"reading_id": 3 * index} for index, row in enumerate(rows)]


def _generate_value(rng: random.Random, non_numeric_rate: float) -> object:
    if rng.random() < non_numeric_rate:
        return rng.choice(NON_NUMERIC_VALUES)
    return rng.choice(
        [rng.randint(0, 320), rng.randint(0, 9000) / 100, 0, 12.05, 50.5, 285, -3]
    )


def _generate_values(rng: random.Random, keys) -> dict:
    return {key: _generate_value(rng, 0.05) for key in keys if rng.random() < 0.9}


def _generate_feed_payload(rng: random.Random) -> dict:
    keys = [key for key, _ in FEED_KEYS.values()]
    data = {
        "aqi": rng.choice([170, 230, "310", "007", "-", 0, 501, 77.5, None, "9" * 20]),
        "city": rng.choice(
            [{"name": "Süd", "geo": [1.5, 2]}, {"geo": [None, "2"]}, {}, "x"]
        ),
        "iaqi": {
            key: {"v": value} for key, value in _generate_values(rng, keys).items()
        },
    }
    sampled_fields = {key: value for key, value in data.items() if rng.random() < 0.85}
    return {
        "status": rng.choice(["ok"] * 6 + ["OK"]),
        "data": rng.choice([sampled_fields] * 9 + ["down"]),
    }


def _generate_response_body(rng: random.Random, payload: dict) -> str | None:
    text = json.dumps(payload, indent=rng.choice([None, 1]))
    malformed_bodies = (
        *MALFORMED_BODIES,
        text[:-1],
        f"{text} x",
        f"[{text}]",
        f"{text},{text}",
    )
    return rng.choice(malformed_bodies) if rng.random() < 0.15 else text


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(rows, len(rows))


def _polls(rng: random.Random, payload_factory) -> list[dict]:
    rows = [
        make_response(
            poll_id,
            _generate_response_body(rng, payload_factory()),
            AS_OF
            + timedelta(
                hours=poll_id // 12 - 9, seconds=rng.choice([0, 0, 1, 7200, 7201])
            ),
            station_id=rng.choice([1, *[poll_id % 7 + 1] * 9]),
            http_status=rng.choice([200] * 10 + [None, 500]),
        )
        for poll_id in range(300)
        if rng.random() < 0.9
    ]
    return _with_duplicates(rng, rows)


def _generate_history_requests(rng: random.Random, keys) -> list[dict]:
    def generate_timestamp(hours_ago: int) -> object:
        text = f"{AS_OF - timedelta(hours=hours_ago):%Y-%m-%dT%H:%M}"
        malformed = (
            None,
            5,
            "2025-02-30T01:00",
            f"{text[:11]}25:00",
            f"{text} ",
            text.replace("T", " "),
        )
        suffixed = (f"{text}Z", f"{text}:30", f"{text}:00+05:30")
        return rng.choice([text] * 20 + [*malformed, *suffixed])

    rows = []
    for request_id in range(30):
        size = rng.choice([0, 20, 30, 40])
        lengths = {
            key: size + rng.choice([0] * 8 + [-3, 2])
            for key in keys
            if rng.random() < 0.9
        }
        hourly = {
            key: [_generate_value(rng, 0.2) for _ in range(n)]
            for key, n in lengths.items()
        }
        hourly["time"] = [generate_timestamp(rng.randint(-2, 30)) for _ in range(size)]
        rows.append(
            make_response(
                0,
                _generate_response_body(rng, {"hourly": hourly}),
                AS_OF,
                station_id=request_id % 9,
            )
            | {"request_id": request_id, "request_kind": "archive"}
            | {"start_date": AS_OF.date() - timedelta(days=2), "end_date": AS_OF.date()}
        )
    return _with_duplicates(rng, rows)


def _generate_model_version(rng: random.Random, version_id: int) -> dict:
    scores = (None, NAN, 0.0, -0.5, 0.91205, 0.91215, 0.9)
    return {
        "version_id": version_id,
        "station_id": rng.choice([1] * 8 + list(range(2, 16))),
        "run_id": rng.randrange(4),
        "model_name": rng.choice(MODEL_NAMES),
        "archived_at": datetime(2024, 3, 10, 2, rng.randrange(4), 31, 999_999),
        "is_best": rng.random() < 0.3,
        "feature_names": rng.sample([*FEATURES, None], rng.randrange(4)),
        "metrics": (
            {m: rng.choice(scores) for m in METRICS} if rng.random() < 0.85 else None
        ),
    }


def _generate_prediction(rng: random.Random, prediction_id: int) -> dict:
    def generate_nullable_list(item_factory) -> list | None:
        items = [
            item_factory() if rng.random() < 0.9 else None
            for _ in range(rng.randrange(5))
        ]
        return items if rng.random() < 0.9 else None

    def generate_daily_forecast() -> dict:
        dates = (
            "2025-02-26",
            "2025-02-27",
            "2025-02-28",
            "2025-02-30",
            "2025-2-27",
            "",
            None,
        )
        return {
            "day_no": rng.choice([1, 2, 3, None]),
            "for_date": rng.choice(dates),
            "aqi": rng.choice([None, NAN, 50.0, 50.01, 89.0, 90.0, 110.0, 111.0]),
        }

    def generate_model_forecast() -> dict:
        name = rng.choice([*MODEL_NAMES[:2], None])
        is_best = rng.choice([True, False, None])
        return {
            "model_name": name,
            "is_best": is_best,
            "predictions": generate_nullable_list(generate_daily_forecast),
        }

    return {
        "prediction_id": prediction_id,
        "station_id": rng.choice([1] * 12 + [2] * 6 + list(range(3, 30))),
        "ts": AS_OF - timedelta(days=rng.randrange(4)),
        "saved_at": AS_OF - timedelta(days=rng.randrange(3)),
        "current_aqi": rng.choice([None, 100, 100, 0, -10]),
        "prediction_horizon_days": 3,
        "all_model_predictions": generate_nullable_list(generate_model_forecast),
    }


def _generate_alert_log(rng: random.Random, log_id: int) -> dict:
    lines = (
        *(
            "Alert Level: VERY UNHEALTHY ",
            "Alert Level:",
            " Alert Level: HIDDEN",
            "=" * 9,
            "",
        ),
        *("AQI: 231", "AQI:7", "AQI: 2x", "AQI: 99999999999", "see AQI: 5", "Message:"),
        *(
            "Timestamp: 2025-01-02T03:04:05",
            "Timestamp: 2024-03-10T02:04:05.25",
            "Timestamp: 20",
        ),
    )
    text = rng.choice(["\n", "\r\n"]).join(rng.choices(lines, k=rng.choice([0, 3, 40])))
    return {"log_id": log_id, "station_id": rng.randrange(10), "log_text": text}
