"""Naive reference implementations of the jobs. They share no code with the library."""

import io
import re
import struct
import zlib

import numpy as np

from tests.support.tables import read_rows


def predict_byte(filter_type: int, rows: list, y: int, i: int, channels: int) -> int:
    """Return the PNG filter's predictor for byte ``i`` of row ``y``."""
    a = rows[y][i - channels] if i >= channels else 0
    b = rows[y - 1][i] if y else 0
    c = rows[y - 1][i - channels] if y and i >= channels else 0
    if filter_type == 4:
        return min((a, b, c), key=lambda v: abs(a + b - c - v))
    return (0, a, b, (a + b) // 2)[filter_type]


def decode_png(content: bytes | None) -> np.ndarray | None:
    if (
        not content
        or not content.startswith(b"\x89PNG")
        or not content.endswith(b"IEND\xaeB`\x82")
    ):
        return None
    chunks, start = {}, 8
    while start < len(content):
        end = start + 8 + int.from_bytes(content[start : start + 4], "big")
        if (
            zlib.crc32(content[start + 4 : end]).to_bytes(4, "big")
            != content[end : end + 4]
        ):
            return None
        chunk_type = content[start + 4 : start + 8]
        chunks[chunk_type], start = (
            chunks.get(chunk_type, b"") + content[start + 8 : end],
            end + 4,
        )
    width, height, _, colour_type = struct.unpack(">IIBB", chunks[b"IHDR"][:10])
    data = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(height, -1)
    rows = data[:, 1:].tolist()
    channels = (data.shape[1] - 1) // width
    for y, row in enumerate(rows):
        for i in range(len(row)):
            row[i] = (
                row[i] + predict_byte(int(data[y, 0]), rows, y, i, channels)
            ) % 256
    values = np.array(rows, np.uint8).reshape(height, width, channels)
    if colour_type == 3:
        return np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[values[..., 0]]
    return values[..., [0, 1, 2] if channels > 2 else [0, 0, 0]]


def file_status(image: np.ndarray | None) -> str:
    return (
        "corrupt"
        if image is None
        else "ok" if image.shape == (32, 32, 3) else "wrong_size"
    )


def list_lines(source: str) -> list[dict]:
    """Return all manifest lines in order, each with its image id, label, status and image."""
    images = {
        row["file_name"]: decode_png(row["file_bytes"])
        for row in read_rows(source, "image_files")
    }
    labels = {
        (r["list_id"], r["line_no"]): r["line_text"]
        for r in read_rows(source, "label_lines")
    }
    lines = sorted(
        read_rows(source, "manifest_lines"), key=lambda r: (r["list_id"], r["line_no"])
    )
    for line in lines:
        image_id = (line.pop("line_text") or "").strip(" \t\r\n")
        label_text = (labels.get((line["list_id"], line["line_no"])) or "").strip(
            " \t\r\n"
        )
        image = images.get(f"{image_id}.png")
        status = file_status(image) if f"{image_id}.png" in images else "missing"
        status = status if image_id else "blank"
        label = int(label_text[0]) if re.fullmatch(r"[0-9](\.0)?", label_text) else None
        line.update(image_id=image_id or None, label=label, status=status, image=image)
    return lines


def valid_pairs(source: str, *splits: str) -> list[dict]:
    lines = [line for line in list_lines(source) if line["split"] in splits]
    return [
        line for line in lines if line["status"] == "ok" and line["label"] is not None
    ]


def valid_records(source: str) -> list[dict]:
    """Return the valid records sorted by id, each with its decoded ``image``."""
    return [
        row | {"image": np.frombuffer(row["pixels"], np.uint8).reshape(32, 32, 3)}
        for row in sorted(
            read_rows(source, "image_records"), key=lambda row: row["record_id"]
        )
        if (row["height"], row["width"], row["channels"], len(row["pixels"] or b""))
        == (
            32,
            32,
            3,
            3072,
        )
    ]


def trainable_records(source: str) -> list[dict]:
    return [
        r
        for r in valid_records(source)
        if r["split"] == "train" and r["label"] in range(10)
    ]


def select_fields(row: dict, *names: str) -> dict:
    return {name: row[name] for name in names}


def standardize(image: np.ndarray) -> np.ndarray:
    return (image - image.mean()) / max(image.std(), image.size**-0.5)


def softmax(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits - logits.max()) / np.exp(logits - logits.max()).sum()


def checkpoints(source: str, model_name: str) -> list[dict]:
    """Return a model's finished checkpoints sorted by ``step``, with their tensors as arrays."""
    rows = [
        r
        for r in read_rows(source, "saved_models")
        if r["model"] == model_name and r["finished"]
    ]
    for row in rows:
        row["step"] = int(row["model_path"].split("-")[-1])
        for layer in row["layers"]:
            if layer["weights"]:
                layer["weights"] = np.reshape(layer["weights"], layer["shape"])
                layer["bias"] = np.array(layer["bias"])
    return sorted(rows, key=lambda row: row["step"])


def layer_outputs(model: dict, image: np.ndarray) -> list[np.ndarray]:
    x = standardize(image) if model["scaling"] == "standardize" else image / 256
    outputs = []
    for layer in model["layers"]:
        if layer["kind"] == "conv":
            kernel_size, stride, input_size = layer["shape"][0], layer["stride"], len(x)
            pad_before = max(kernel_size - stride, 0) // 2
            padded = np.pad(
                x, ((pad_before, kernel_size), (pad_before, kernel_size), (0, 0))
            )
            x = layer["bias"] + sum(
                padded[i : i + input_size : stride, j : j + input_size : stride]
                @ layer["weights"][i, j]
                for i, j in np.ndindex(kernel_size, kernel_size)
            )
        elif layer["kind"] == "maxpool":
            x = x.reshape(len(x) // 2, 2, len(x) // 2, 2, -1).max(axis=(1, 3))
        elif layer["kind"] == "meanpool":
            x = x.mean(axis=(0, 1))
        else:
            x = x.ravel() @ layer["weights"] + layer["bias"]
        if layer["activation"] != "none":
            x = np.where(x > 0, x, np.expm1(x) if layer["activation"] == "elu" else 0)
        outputs.append(x)
    return outputs


def logits(model: dict, image: np.ndarray) -> np.ndarray:
    return layer_outputs(model, image)[-1]


def mean_loss(model: dict, records: list[dict]) -> float:
    return float(
        np.mean(
            [-np.log(softmax(logits(model, r["image"]))[r["label"]]) for r in records]
        )
    )


def holdout_precision(source: str, model: dict) -> dict:
    pairs = valid_pairs(source, "train")
    holdout = pairs[9 * len(pairs) // 10 :]
    scores = [(logits(model, line["image"]), line["label"]) for line in holdout]
    hits = sum(bool(z[label] == z.max()) for z, label in scores)
    precision = hits / len(holdout)
    return {
        "step": model["step"],
        "examples": len(holdout),
        "hits": hits,
        "precision_at_1": precision,
    }


def whiten(vectors: np.ndarray) -> np.ndarray:
    """Fit and apply ZCA whitening to the rows, using their SVD."""
    u, s, vt = np.linalg.svd(vectors - vectors.mean(axis=0), full_matrices=False)
    return u * (s / np.sqrt(s**2 / len(vectors) + 1e-5)) @ vt


def valid_descriptors(source: str, split: str) -> np.ndarray:
    descriptor_sets = [
        row["features"] or []
        for row in read_rows(source, "descriptor_sets")
        if row["split"] == split
    ]
    descriptors = np.array(
        [d for features in descriptor_sets for d in features if d and len(d) == 128],
        float,
    )
    return descriptors[np.isfinite(descriptors).all(axis=1)]


def nearest(
    descriptors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of and squared distance to each descriptor's nearest centroid."""
    sq_distances = np.array(
        [((centroids - descriptor) ** 2).sum(axis=1) for descriptor in descriptors]
    )
    return sq_distances.argmin(axis=1), sq_distances.min(axis=1)


def haralick(volume: np.ndarray, offset: tuple) -> np.ndarray:
    def entropy(probs: np.ndarray) -> float:
        return -(probs[probs > 0] * np.log2(probs[probs > 0])).sum()

    coords = np.argwhere(np.ones(volume.shape))
    in_bounds = ((coords + offset >= 0) & (coords + offset < volume.shape)).all(axis=1)
    p = np.zeros((256, 256))
    np.add.at(
        p,
        (
            volume[tuple(coords[in_bounds].T)],
            volume[tuple((coords[in_bounds] + offset).T)],
        ),
        1,
    )
    p = (p + p.T) / (2 * p.sum())
    i, j = np.indices(p.shape)

    def variance(values: np.ndarray) -> float:
        return (p * (values - (p * values).sum()) ** 2).sum()

    mean = (p * i).sum()
    marginal_entropy = entropy(p.sum(axis=1))
    mutual_info = max(2 * marginal_entropy - entropy(p), 0)
    has_variance = variance(i) > 0
    return np.array(
        [
            (p**2).sum(),
            (p * (i - j) ** 2).sum(),
            (p * (i - mean) * (j - mean)).sum() / variance(i) if has_variance else 1,
            variance(i),
            (p / (1 + (i - j) ** 2)).sum(),
            (p * (i + j)).sum(),
            variance(i + j),
            entropy(np.bincount((i + j).ravel(), p.ravel())),
            entropy(p),
            variance(abs(i - j)),
            entropy(np.bincount(abs(i - j).ravel(), p.ravel())),
            -mutual_info / marginal_entropy if has_variance else 0,
            np.sqrt(1 - np.exp(-2 * mutual_info)),
        ]
    )


def valid_arrays(source: str) -> dict[str, np.ndarray]:
    """Return the loadable, correctly shaped float arrays by file name, in channels-last layout."""
    arrays = {}
    for file in read_rows(source, "tensor_files"):
        try:
            array = np.load(io.BytesIO(file["file_bytes"] or b""))
        except (ValueError, EOFError):
            continue
        if array.dtype.kind == "f" and array.shape[1:] in ((3, 32, 32), (32, 32, 3)):
            channels_last = (
                array.transpose(0, 2, 3, 1) if array.shape[1] == 3 else array
            )
            arrays[file["file_name"]] = channels_last.astype(float)
    return arrays
