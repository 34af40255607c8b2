from lumaframe.llm.__main__ import main
from tests.support.tables import read_rows


def test_job_writes_result_and_output_files(spark, tiny, tmp_path):
    main(["export_token_ids", "--tables", tiny, "--output", str(tmp_path)])
    token_counts = [
        sum(r["n_tokens"] for r in read_rows(tmp_path, t))
        for t in ("result", "manifest")
    ]
    assert token_counts[0] == token_counts[1] > 0

    main(["format_conversations", "--tables", tiny, "--output", str(tmp_path)])
    assert all(
        row["text"].startswith("<turn>") for row in read_rows(tmp_path, "result")
    )
