"""Small synthetic tables covering the edge cases and malformed data that the jobs must handle."""

import io
import math
import struct
import zlib
from datetime import datetime, timedelta, timezone

import numpy as np

from tests.support.naive import predict_byte

NAN, INF = math.nan, math.inf
LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1
HOT_RUN_ID = 7


def timestamp_at(seconds: float) -> datetime:
    return datetime(2025, 3, 9, 5, tzinfo=timezone.utc) + timedelta(seconds=seconds)


def encode_png(
    pixels: np.ndarray, filters=(0, 1, 2, 3, 4), palette: np.ndarray | None = None
) -> bytes:
    """Encode ``(height, width, channels)`` bytes as a PNG, cycling through ``filters`` by row."""

    def encode_chunk(chunk_type: bytes, data: bytes) -> bytes:
        return (
            struct.pack(">I", len(data))
            + chunk_type
            + data
            + struct.pack(">I", zlib.crc32(chunk_type + data))
        )

    height, width, channels = pixels.shape
    rows = pixels.reshape(height, -1).tolist()
    data = bytearray()
    for y, row in enumerate(rows):
        filter_type = filters[y % len(filters)]
        data.append(filter_type)
        data.extend(
            (v - predict_byte(filter_type, rows, y, i, channels)) % 256
            for i, v in enumerate(row)
        )
    colour_type = {1: 0, 2: 4, 3: 2, 4: 6}[channels] if palette is None else 3
    compressed = zlib.compress(data)
    return (
        b"\x89PNG\r\n\x1a\n"
        + encode_chunk(
            b"IHDR", struct.pack(">IIBBBBB", width, height, 8, colour_type, 0, 0, 0)
        )
        + (b"" if palette is None else encode_chunk(b"PLTE", palette.tobytes()))
        + encode_chunk(b"IDAT", compressed[:5])
        + encode_chunk(b"IDAT", compressed[5:])
        + encode_chunk(b"IEND", b"")
    )


def encode_array(array: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, array)
    return buffer.getvalue()


def tables() -> dict[str, list]:
    rng = np.random.default_rng(5)
    records = _make_image_records(rng)
    centroids = rng.integers(0, 256, (100, 128)).astype(float)
    centroids[60] = centroids[20]
    centroids[31] = centroids[30] + 2
    manifest, labels = _make_manifest_and_label_lines(rng)
    rows_by_table = {
        "image_files": _make_image_files(rng),
        "manifest_lines": manifest,
        "label_lines": labels,
        "tensor_files": _make_tensor_files(rng),
        "tensor_labels": [
            (f"X_train_{n // 3}", n % 3, f" {n % 12}\r") for n in range(21)
        ],
        "image_records": records,
        "descriptor_sets": _make_descriptor_sets(rng, centroids),
        "saved_models": _make_saved_models(rng, centroids),
        "scalar_summaries": _with_duplicates(_make_summaries(rng)),
        "log_lines": _with_duplicates(_make_log_lines()),
        "class_scores": _with_duplicates(
            _make_class_scores(rng, [record[0] for record in records])
        ),
        "checkpoint_tensors": _with_duplicates(_checkpoints(rng)),
        "tower_tensors": _with_duplicates(_towers(rng)),
    }
    return {
        name: [rows[i] for i in rng.permutation(len(rows))]
        for name, rows in rows_by_table.items()
    }


def _with_duplicates(rows: list) -> list:
    """Duplicate every seventh row and repeat the first until it is about a third of the table."""
    return rows + rows[::7] + rows[:1] * (len(rows) // 2)


def _random_pixels(rng, *shape: int) -> np.ndarray:
    return rng.integers(0, 256, shape, dtype=np.uint8)


def _random_choice(rng, choices: list):
    return choices[rng.integers(len(choices))]


def _make_image_files(rng) -> list:
    valid_png = encode_png(_random_pixels(rng, 32, 32, 3))
    files = {
        f"{n:03d}.png": encode_png(_random_pixels(rng, 32, 32, 3), (n % 5, 4, 3))
        for n in range(20)
    }
    files |= {
        "grey.png": encode_png(_random_pixels(rng, 32, 32, 1)),
        "grey alpha.png": encode_png(_random_pixels(rng, 32, 32, 2)),
        "rgba.png": encode_png(_random_pixels(rng, 32, 32, 4)),
        "palette.png": encode_png(
            _random_pixels(rng, 32, 32, 1) % 7, palette=_random_pixels(rng, 7, 3)
        ),
        "flat.png": encode_png(np.full((32, 32, 3), 77, np.uint8)),
        "wide.png": encode_png(_random_pixels(rng, 16, 64, 3)),
        "dot.png": encode_png(_random_pixels(rng, 1, 1, 3)),
        "../up.png": valid_png,
        "001.png.tmp": valid_png,
        "cut.png": valid_png[:200],
        "no_end.png": valid_png[:-12],
        "last_byte.png": valid_png[:-1],
        "damaged.png": valid_png[:90] + bytes([valid_png[90] ^ 1]) + valid_png[91:],
        "page.png": b"<html>Not found</html>",
        "empty.png": b"",
        "null.png": None,
    }
    return [
        (name, timestamp_at(n), content)
        for n, (name, content) in enumerate(files.items())
    ]


def _make_manifest_and_label_lines(rng) -> tuple[list, list]:
    ids = (
        [f"{n:03d}" for n in range(20)]
        + ["007"] * 25
        + [
            None,
            "",
            " \r",
            "  003\t\r",
            "3",
            "GREY",
        ]
    )
    ids += ["\ufeff004", "005\xa0", "006\n", "001,002", "absent", "../up", "grey alpha"]
    ids += "grey rgba palette flat wide dot cut no_end last_byte damaged page empty null".split()
    label_texts = [str(n) for n in range(10)] * 5 + ["3.0", "\t4 \r", "5\n"]
    label_texts += [None, "", "10", "-1", "3.5", "3.00", "５", "cat", "7\x85"]
    manifest, labels = [], []
    for list_id, split in (
        (HIGHEST_ID, "train"),
        (2, "test"),
        (LOWEST_ID, "train"),
        (9, "test"),
    ):
        manifest += [
            (list_id, 3 * n, split, ids[i])
            for n, i in enumerate(rng.permutation(len(ids)))
        ]
    for list_id, n_lines in (
        (HIGHEST_ID, len(ids) + 1),
        (2, len(ids) - 1),
        (LOWEST_ID, len(ids)),
        (4, 2),
    ):
        labels += [
            (list_id, 3 * n, _random_choice(rng, label_texts)) for n in range(n_lines)
        ]
    return manifest + [(5, 0, "train", "000")], labels + [(5, 0, "1")]


def _make_tensor_files(rng) -> list:
    def random_npy(*shape: int, dtype=np.float64) -> bytes:
        return encode_array(rng.random(shape).astype(dtype))

    tensor_with_nan = rng.random((3, 3, 32, 32))
    tensor_with_nan[1, 2, 3, 4] = NAN
    return [
        ("X_train_0.npy", random_npy(2, 3, 32, 32)),
        ("X_train_0_zca.npy", random_npy(2, 32, 32, 3, dtype=np.float32)),
        ("X_train_1.npy", random_npy(3, 32, 32, 3)),
        ("X_train_1_zca.npy", random_npy(3, 3, 32, 32)[:-1]),
        ("X_test_2.npy", random_npy(1, 3, 32, 32, dtype=np.float32)),
        ("X_test_2_zca.npy", random_npy(0, 3, 32, 32)),
        ("X_test_3.npy", None),
        ("X_test_4.npy", random_npy(2, 3, 24, 24)),
        ("X_train_5_zca.npy", random_npy(1, 3, 32, 32)),
        ("X_train_6.npy", encode_array(tensor_with_nan)),
        ("X_train_7.npy", random_npy(0, 32, 32, 3)),
        ("X_train_8.npy", random_npy(1, 3, 32, 32)[:40]),
        ("X_train_9.npy", random_npy(1, 3, 32, 32)[:8]),
        ("X_train_10.npy", random_npy(1, 3, 32, 32, dtype=np.int64)),
        ("X_train_11.npy", random_npy(3, 32, 32)),
        ("X_train_12.npy", b""),
    ]


def _make_image_records(rng) -> list:
    ids = [
        LOWEST_ID,
        HIGHEST_ID,
        *rng.integers(-(2**62), 2**62, 150).tolist(),
        *range(100, 220),
    ]
    labels = [3] * 6 + [0, 1, 2, 4, 5, 6, 7, 8] * 2 + [None]
    duplicate_image = _random_pixels(rng, 3072).tobytes()
    images = [
        bytes(3072),
        b"\xff" * 3072,
        b"\x01\x02\x03" * 1024,
        duplicate_image,
        duplicate_image,
    ]
    images += [
        (_random_pixels(rng, 3072) // (1 + n % 40)).tobytes() for n in range(len(ids))
    ]
    records = [
        (
            record_id,
            "test" if n % 6 == 5 else "train",
            _random_choice(rng, labels),
            32,
            32,
            3,
            pixels,
        )
        for n, (record_id, pixels) in enumerate(zip(ids, images))
    ]
    return records + [
        (1, "train", 1, 32, 32, 3, None),
        (2, "test", None, -1, -1, -1, b""),
        (3, "train", 2, 16, 64, 3, duplicate_image),
        (4, "train", 2, None, 32, 3, duplicate_image),
        (5, "train", 2, 32, 32, 3, duplicate_image[:-1]),
        (6, "train", 10, 32, 32, 3, duplicate_image),
        (7, "test", -(2**31), 32, 32, 3, duplicate_image),
        (8, "train", 2**31 - 1, 2**31 - 1, 2**31 - 1, 3, duplicate_image),
    ]


def _make_descriptor_sets(rng, centroids: np.ndarray) -> list:
    def sample_near(centroid_index: int) -> list:
        return (centroids[centroid_index] + rng.integers(-9, 10, 128)).tolist()

    rows = [
        (
            n,
            f"{n % 30}",
            "test" if n % 5 == 0 else "train",
            float(label),
            [sample_near(10 * label + i % 3) for i in range(n % 9)],
        )
        for n, label in enumerate([1, 4, 8] * 25)
    ]
    malformed = [
        None,
        [],
        sample_near(0)[:-1],
        sample_near(0) + [1.0],
        [NAN] + sample_near(0)[1:],
        [None] + sample_near(0)[1:],
    ]
    midpoint = (centroids[30] + 1).tolist()
    return rows + [
        (
            LOWEST_ID,
            "a",
            "train",
            None,
            [*malformed, sample_near(60), [-INF] * 128, midpoint, midpoint],
        ),
        (HIGHEST_ID, "a", "train", -1.0, [sample_near(n % 100) for n in range(300)]),
        (100, "b", "train", NAN, None),
        (101, "b", "train", 2.5, [sample_near(5)]),
        (102, "b", "test", None, []),
        (103, "b", "test", 1e300, malformed),
    ]


def _make_saved_models(rng, centroids: np.ndarray) -> list:
    def make_layer(kind: str, activation="none", shape=None, stride=1) -> dict:
        row = {"kind": kind, "stride": stride, "activation": activation, "shape": shape}
        if shape:
            stddev = math.sqrt(2 / math.prod(shape[:-1]))
            row["weights"] = rng.normal(0, stddev, math.prod(shape)).tolist()
            row["bias"] = rng.normal(0, 0.1, shape[-1]).tolist()
        return row

    def make_allconv_layers() -> list:
        return [
            make_layer("conv", "relu", [3, 3, 3, 2]),
            make_layer("conv", "relu", [3, 3, 2, 2]),
            make_layer("conv", "relu", [3, 3, 2, 3], stride=2),
            make_layer("conv", "relu", [1, 1, 3, 10]),
            make_layer("meanpool"),
            make_layer("dense", shape=[10, 10]),
        ]

    elu_layers = [
        make_layer("conv", "elu", [3, 3, 3, 2]),
        make_layer("maxpool", stride=2),
        make_layer("dense", shape=[512, 10]),
    ]
    mlp_layers = [
        make_layer("dense", "elu", [3072, 4]),
        make_layer("dense", shape=[4, 10]),
    ]
    codebook_layers = [
        make_layer("centres")
        | {"shape": [100, 128], "weights": centroids.ravel().tolist()}
    ]
    return [
        (
            "a-1/ckpt-9",
            "allconv",
            timestamp_at(9),
            True,
            "standardize",
            make_allconv_layers(),
        ),
        (
            "a-1/ckpt-10",
            "allconv",
            timestamp_at(1),
            True,
            "standardize",
            make_allconv_layers(),
        ),
        (
            "a-1/ckpt-0",
            "allconv",
            timestamp_at(0),
            True,
            "standardize",
            make_allconv_layers(),
        ),
        (
            "a-1/ckpt-11",
            "allconv",
            timestamp_at(2),
            False,
            None,
            make_allconv_layers()[:1] + [None],
        ),
        ("e/ckpt-50", "elu", timestamp_at(3), True, "div256", elu_layers),
        ("m/ckpt-0", "mlp", timestamp_at(4), True, "div256", mlp_layers),
        ("d/ckpt-1", "dictionary", timestamp_at(5), True, None, codebook_layers),
    ]


def _make_summaries(rng) -> list:
    flags = [{"batch_size": 100, "towers": 4}] * 6 + [
        {"batch_size": 2**31 - 1, "towers": 2}
    ]
    flags += [None, {"batch_size": None, "towers": 1}, {"batch_size": 5, "towers": 0}]
    edge_cases = [
        None,
        NAN,
        INF,
        -INF,
        0.0,
        -0.00001,
        0.03125,
        0.09375,
        0.00015,
        2.5e22,
    ]
    tags = [
        "total_loss",
        "tower_0/total_loss",
        "test_accuracy",
        "step_seconds",
        "Total_Loss",
    ]
    rows = []
    for run_id, n_points in (
        (HOT_RUN_ID, 400),
        (LOWEST_ID, 30),
        (HIGHEST_ID, 12),
        (1, 1),
    ):
        for tag in tags:
            steps = [50 * n for n in range(n_points)]
            for seconds, step in enumerate(steps + steps[n_points // 2 :: 3]):
                value = (
                    _random_choice(rng, edge_cases)
                    if rng.random() < 0.15
                    else 3 * rng.random()
                )
                rows.append(
                    (
                        run_id,
                        step,
                        tag,
                        timestamp_at(seconds + 0.25),
                        value,
                        _random_choice(rng, flags),
                    )
                )
    return rows + [
        (2, 0, "total_loss", timestamp_at(0), NAN, None),
        (3, 5, "total_loss", timestamp_at(0), NAN, None),
        (3, 5, "total_loss", timestamp_at(1), 1.0, None),
        (3, HIGHEST_ID, "total_loss", timestamp_at(2), 2.0, None),
        (4, 0, "learning_rate", timestamp_at(0), None, None),
    ]


def _make_log_lines() -> list:
    def throughput_line(
        time="2025-03-09 02:30:00.123456", loss="1.50", rate="300.5"
    ) -> str:
        return f"{time}: step 20, loss = {loss} ({rate} examples/sec; 0.250 sec/batch)"

    # Deliberately includes truncated, concatenated and malformed lines.
    losses = [
        "nan\t",
        "-inf",
        "1",
        "1e3",
        "NaN",
        "-nan",
        "1.0%",
        "1.0\u2028",
        "1." + "3" * 400,
    ]
    steps = ["007", " 5", "\uff15", "9" * 18, "9" * 19]
    times = ["2024-02-29 23:59:59", "2025-02-29 10:00:00", "2025-13-01 10:00:00"]
    times += [
        f"2025-01-01{t}"
        for t in (" 24:00:00", " 10:00:60", " 10:00:00.123", "T10:00:00")
    ]
    lines = [
        *[
            f"iteration 0 test accuracy: {percent}"
            for percent in ("9.5000%", "inf%", "1.0")
        ],
        *[f"  iteration 5 loss: {loss}" for loss in losses],
        *[f"iteration {step} training loss: -0.25\r" for step in steps],
        *[throughput_line(time) for time in times],
        throughput_line(),
        throughput_line()[:-1],
        throughput_line(loss="nan", rate="inf"),
        "iteration 5 loss: 1.0\niteration 6 loss: 2.0",
        "ITERATION 5 LOSS: 1.0",
        "x" * 50_000,
        "",
        None,
    ]
    return [(HOT_RUN_ID if n % 3 else n, 2 * n, line) for n, line in enumerate(lines)]


def _make_class_scores(rng, record_ids: list) -> list:
    edge_cases = [None, [], [1.0] * 9, [1.0] * 11, [2.0] * 10, [-0.0, 0.0] + [-1.0] * 8]
    edge_cases += [[first] + [0.5] * 9 for first in (None, NAN, INF, -INF, 1000.0)] + [
        [-1000.0] * 9 + [1000.0]
    ]

    def random_logits() -> list | None:
        if rng.random() < 0.2:
            return _random_choice(rng, edge_cases)
        return rng.normal(0, 2, 10).round(1).tolist()

    rows = [(HOT_RUN_ID, record_ids[0], 0, [float(n) for n in range(10)])]
    rows += [
        (HOT_RUN_ID, record_id, 0, random_logits())
        for record_id in record_ids[1:] + [999]
    ]
    rows += [
        (HIGHEST_ID, record_id, n, random_logits())
        for record_id in record_ids[:25]
        for n in range(4)
    ]
    rows += [
        (run_id, record_id, 0, random_logits())
        for run_id in (1, 2, 3, 4)
        for record_id in record_ids[: 3 * run_id]
    ]
    return rows + [(5, 999, 0, [0.0] * 10), (6, 100, 1, [0.0] * 10)]


def _random_values(rng, length: int) -> list | None:
    valid_values = (rng.normal(0, 1, length) * (rng.random(length) < 0.7)).tolist()
    edge_cases = [None, [], valid_values[:-1], [None] * length] + [
        [v] + valid_values[1:] for v in (None, NAN, -INF, 3e38)
    ]
    return _random_choice(rng, edge_cases) if rng.random() < 0.2 else valid_values


def _checkpoints(rng) -> list:
    rows = []
    for run_id, steps in (
        (HOT_RUN_ID, range(70)),
        (1, (9, 10)),
        (2, (0, 10**6, HIGHEST_ID)),
        (3, (5,)),
    ):
        for seconds, step in enumerate([*steps, *steps[::2]]):
            for param, length in (
                ("conv/weights", 35),
                ("conv/biases", 3),
                ("weights", 16),
            ):
                for slot in ("raw", "averaged", "adam_m"):
                    is_complete = run_id != 3 and rng.random() < 0.9
                    rows.append(
                        (
                            run_id,
                            step,
                            param,
                            slot,
                            timestamp_at(seconds),
                            is_complete,
                            [length],
                            _random_values(rng, length),
                        )
                    )
    return rows + [
        (4, 1, "conv/weights", "raw", timestamp_at(0), True, [2], [1.0, NAN]),
        (HIGHEST_ID, 1, "conv/weights", "raw", timestamp_at(0), True, [1], [1.0]),
        (HIGHEST_ID, 2, "conv/weights", "adam_v", timestamp_at(0), True, [1], [1.0]),
    ]


def _towers(rng) -> list:
    tensors = [
        ("conv/weights", "gradient", 37),
        ("total_loss", "loss", 1),
        ("conv", "activation", 9),
    ]
    tensors += [
        ("Conv", "activation", 2),
        ("a/tower_12/b", "gradient", 16),
        ("Tower_1/c", "activation", 1),
    ]
    batch_sizes = [100] * 6 + [7, 2**31 - 1, 0, -1, None]
    return [
        (
            run_id,
            step,
            f"tower_{tower}/{name}" if n_towers > 1 else name,
            kind,
            _random_choice(rng, batch_sizes),
            _random_values(rng, length),
        )
        for run_id, n_steps, n_towers in ((HOT_RUN_ID, 1, 60), (1, 25, 2), (2, 10, 1))
        for step in range(n_steps)
        for tower in range(n_towers)
        for name, kind, length in tensors
    ]
