import pytest

from lumaframe.location import Location
from lumaframe.sources.text import read_lists
from lumaframe.sources.text_log import TextLog

LINES = [f"iteration {step} loss: 0.5 ±0.1" for step in range(200)]


@pytest.fixture
def path(tmp_path):
    return tmp_path / "accuracy.txt"


@pytest.mark.parametrize("can_append", [True, False])
def test_resumed_log_truncates_lines_after_checkpoint(
    spark, path, monkeypatch, can_append
):
    monkeypatch.setattr(Location, "can_append", can_append)
    interrupted_log, resumed_log = (
        TextLog(Location(path.as_uri()), part_bytes=300) for _ in range(2)
    )
    interrupted_log.cut(0)
    for line in LINES[:35]:
        interrupted_log.append(line)
    checkpoint_offset = interrupted_log.size
    for _ in range(60):
        interrupted_log.append("a line after the last checkpoint")

    resumed_log.cut(checkpoint_offset)
    resumed_log.append()
    for start in range(35, 200, 3):
        resumed_log.append(*LINES[start : start + 3])
    assert [
        row.line_text for row in sorted(read_lists(spark, {0: str(path)}).collect())
    ] == LINES


def test_append_on_object_store_rewrites_only_last_part(path, monkeypatch):
    write_sizes = []
    original_write_bytes = Location.write_bytes

    def write_bytes_spy(location: Location, content: bytes) -> None:
        write_sizes.append(len(content))
        original_write_bytes(location, content)

    monkeypatch.setattr(Location, "can_append", False)
    monkeypatch.setattr(Location, "write_bytes", write_bytes_spy)
    log = TextLog(Location(path.as_uri()), part_bytes=300)
    log.cut(0)
    for line in LINES:
        log.append(line)
    assert len(write_sizes) == len(LINES) and max(write_sizes) < 340
    assert (
        "".join(part.read_text() for part in sorted(path.iterdir())).splitlines()
        == LINES
    )

    log.cut(0)
    assert not any(part.stat().st_size for part in path.iterdir())
