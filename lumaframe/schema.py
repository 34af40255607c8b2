"""Image shapes, class counts and input table schemas."""

from typing import NamedTuple


class Shape(NamedTuple):
    """Dimensions of a channel-last image, indexed as ``(y * width + x) * channels + c``."""

    height: int
    width: int
    channels: int

    @property
    def size(self) -> int:
        return self.height * self.width * self.channels


IMAGE_SHAPE = Shape(32, 32, 3)
NUM_CLASSES = 10
SPLITS = ("train", "test")
SIFT_LENGTH = 128
SURF_LENGTH = 64

# Join key between a manifest line and the corresponding line in the label file.
LINE_KEY = ["list_id", "line_no"]

TABLE_SCHEMAS = {
    "image_files": "file_name string, modified_at timestamp, file_bytes binary",
    "manifest_lines": "list_id bigint, line_no bigint, split string, line_text string",
    "label_lines": "list_id bigint, line_no bigint, line_text string",
    "tensor_files": "file_name string, file_bytes binary",
    "tensor_labels": "shard string, line_no bigint, line_text string",
    "image_records": (
        "record_id bigint, split string, label int, height int, width int, channels int, "
        "pixels binary"
    ),
    "whitened_records": "record_id bigint, split string, label int, whitened array<float>",
    "descriptor_sets": (
        "set_id bigint, image_name string, split string, label double, "
        "features array<array<double>>"
    ),
    "saved_models": (
        "model_path string, model string, saved_at timestamp, finished boolean, scaling string, "
        "layers array<struct<kind string, stride int, activation string, shape array<int>, "
        "weights array<float>, bias array<float>>>"
    ),
    "scalar_summaries": (
        "run_id bigint, step bigint, tag string, wall_time timestamp, reading double, "
        "flags struct<batch_size int, towers int>"
    ),
    "log_lines": "run_id bigint, line_no bigint, line_text string",
    "class_scores": "run_id bigint, record_id bigint, pass_no int, logits array<float>",
    "checkpoint_tensors": (
        "run_id bigint, step bigint, param string, slot string, saved_at timestamp, "
        "finished boolean, shape array<int>, vals array<float>"
    ),
    "tower_tensors": (
        "run_id bigint, step bigint, tensor_name string, kind string, n_examples int, "
        "vals array<float>"
    ),
}
