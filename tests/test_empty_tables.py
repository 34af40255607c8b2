import pytest

from lumaframe.cli import JOBS
from lumaframe.plans import trials

# These jobs return one row per declared class or codeword, even when it is unused.
EMPTY_INPUT_ROW_COUNTS = {"count_label_domain": 10, "refine_visual_codebook": 100}


@pytest.mark.parametrize("job", JOBS)
def test_job_handles_empty_input(spark, empty, job):
    run_job = getattr(trials, job, JOBS[job])
    assert len(run_job(spark, empty).collect()) == EMPTY_INPUT_ROW_COUNTS.get(job, 0)
