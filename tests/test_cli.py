import re
from pathlib import Path

import pytest

from lumaframe import cli
from lumaframe.location import Location
from lumaframe.training.run_folder import RunFolder


@pytest.mark.parametrize(
    "command", [[], ["train_allconv_from_files"], ["split_by_position"]]
)
def test_help(capsys, command):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([*command, "--help"])
    assert exc_info.value.code == 0
    assert (
        "--train-lists" if command else "stream_run_monitor"
    ) in capsys.readouterr().out


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert re.findall(r"^### `(\w+)`", job_docs, re.MULTILINE) == list(cli.JOBS)


def test_recipe_can_be_selected_and_overridden(spark, tiny, tmp_path):
    recipe_args = [
        "--recipe",
        "SMALL_NORMALIZED_NET",
        "--set",
        "steps=2",
        "width=0.1",
        "method=descent",
    ]
    cli.main(
        [
            "train_small_convnet",
            "--tables",
            tiny,
            "--output",
            str(tmp_path),
            *recipe_args,
        ]
    )
    checkpoint = RunFolder(Location.resolve(spark, tmp_path)).latest()
    assert (checkpoint.state.step, checkpoint.state.slots) == (2, ("raw",))
    assert checkpoint.network.layers[1].kind == "batchnorm"
