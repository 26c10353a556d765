"""Tests that the CLI exposes every job and passes options with the correct types."""

import pytest

from tests.support import make_candidate, message, to_sorted_tuples, write_tables
from wardcast import cli


def test_every_job_has_help_text(capsys):
    parser = cli.build_parser()
    for name, job in cli.JOBS.items():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out


def test_parses_date_and_numeric_options_and_saves_result(spark, tmp_path, out_dir):
    candidates = [
        make_candidate(patient_id, 1, "2020-01-01", "2020-03-01")
        for patient_id in (1, 2)
    ]
    data_dir = write_tables(tmp_path, candidate_stays=candidates)
    cli.main(
        [
            "allocate_beds",
            data_dir,
            "--as-of=2020-02-01",
            "--capacity=1",
            "--save",
            out_dir,
        ]
    )
    assert to_sorted_tuples(spark.read.parquet(out_dir), "outcome") == [
        ("bed",),
        ("clipped",),
    ]


def test_stream_accepts_files_per_batch_and_read_table_shows_output(
    spark, tmp_path, out_dir, capsys
):
    data_dir = write_tables(
        tmp_path, admission_feed=[message(1, "2025-01-01", 1, None)]
    )
    cli.main(
        [
            "stream_ingest_admissions",
            data_dir,
            "--out-dir",
            out_dir,
            "--files-per-batch=1",
        ]
    )
    capsys.readouterr()
    cli.main(["read_table", out_dir, "quarantined_messages"])
    assert "missing_admission_date" in capsys.readouterr().out
