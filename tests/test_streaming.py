"""Check that streaming jobs match batch results regardless of arrival order, micro-batch boundaries and restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from haysift.sources.tables import CARD_FEATURES
from haysift.statements import get_statement
from haysift.streaming import jobs
from tests.helpers import assert_same_rows, run_sql

STREAMED_TABLES = {
    jobs.stream_load_payment_files: "payment_files",
    jobs.stream_dedupe_cards: "card_txns",
    jobs.stream_fraud_alerts: "payments_test",
    jobs.stream_class_counts_by_hour: "card_txns",
    jobs.stream_confusion_by_day: "score_log",
    jobs.stream_feature_statistics: "card_txns",
}
EMPTY_INPUT_RESULTS = {
    jobs.stream_feature_statistics: [
        (name, 0, 0, None, None, None, None) for name in CARD_FEATURES
    ]
}


def delete_last_commit(output_dir):
    """Simulate a crash after a micro-batch is written but before it is committed to the checkpoint."""
    [commits_dir] = output_dir.glob("progress/*/commits")
    for commit_file in list(commits_dir.iterdir()):
        commit_file.unlink()


@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_stream_recovers_from_crash_without_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path, job
):
    table_name = STREAMED_TABLES[job]
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    source_dir = data_dir / f"{table_name}.parquet"
    source_dir.mkdir(parents=True)
    for static_file in ("model_runs.parquet", "stored_models.parquet"):
        (data_dir / static_file).write_bytes(
            (Path(awkward_dir) / static_file).read_bytes()
        )
    rows = pq.read_table(f"{awkward_dir}/{table_name}.parquet")

    assert_same_rows(
        job(spark, str(data_dir), str(output_dir)).collect(),
        EMPTY_INPUT_RESULTS.get(job, []),
    )
    pq.write_table(rows[1::2], source_dir / "first.parquet")
    job(spark, str(data_dir), str(output_dir))
    delete_last_commit(output_dir)
    pq.write_table(rows[0::2], source_dir / "late.parquet")
    result = job(spark, str(data_dir), str(output_dir))

    assert_same_rows(
        result.collect(), run_sql(get_statement(job.__name__), awkward_dir)[1]
    )
