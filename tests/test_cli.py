import pytest

from reelwright import cli
from reelwright.operators.facets import Selection
from reelwright.runtime import run_concurrently
from tests.test_against_sql import REFERENCE_SQL


def test_cli_options_match_job_parameters():
    parse_args = cli.build_parser().parse_args
    args = parse_args(
        [
            "insights_page",
            "data",
            "--selection",
            '{"years": [2020]}',
            "--out-dir",
            "out",
        ]
    )
    assert (args.selection, args.out_dir) == (Selection(years=[2020]), "out")
    assert parse_args(["full_backup", "data", "--at", "2025-02-01T00:00"]).at.month == 2
    with pytest.raises(SystemExit):
        parse_args(["embed_plots_pretrained", "data"])


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.JOBS)


def test_jobs_without_reference_sql_run_on_empty_catalogue(spark, empty_dir):
    excluded_jobs = {
        "embed_plots_pretrained",
        "suggest_genres",
        "back_up_changes",
        "restore_table",
    }
    job_names = [
        name
        for name, job in cli.JOBS.items()
        if job not in REFERENCE_SQL and name not in excluded_jobs
    ]
    row_counts = run_concurrently(
        spark, lambda name: len(cli.JOBS[name](spark, empty_dir).collect()), job_names
    )
    expected_counts = {
        "full_backup": 6,
        "approx_distinct_people": 1,
        "overview_page": 7,
        "insights_page": 3,
    }
    assert {
        name: count for name, count in zip(job_names, row_counts) if count
    } == expected_counts
