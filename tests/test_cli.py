"""Tests for settings loading and the command-line interface."""

import pytest

from greenlane.catalog import QUERIES
from greenlane.cli import main
from greenlane.errors import SettingError
from greenlane.jobs.backfill import history_table
from greenlane.jobs.current_verdicts import CurrentVerdicts
from greenlane.jobs.ledger import SentLedger
from greenlane.jobs.worklists import Worklists
from greenlane.policy import Corrections, Policy
from greenlane.quality.quarantine import ValidatedLeaves
from greenlane.settings import load_settings
from greenlane.sources.inputs import TableMapping
from greenlane.sources.stored import StoredTable
from greenlane.streaming.intake_counts import IntakeCounts
from tests.claims import make_claim, leave_of, merge_tables
from tests.support import to_tuples, write_tables

# The URL and credentials are dummy test values.
DATABASE_SETTINGS = """
output = "results"

[database]
url = "jdbc:example://claims.invalid/main"
options = { user = "screening", password = "${CLAIMS_PASSWORD}" }

[tables.actions]
table = "audit.measures"
split_column = "measure_no"
columns = { member_id = "person" }

[policy]
day_limit = 15
corrections = { signed_tenure = true }
"""


@pytest.fixture
def settings_file(tmp_path):
    def write(text):
        (tmp_path / "settings.toml").write_text(text)
        return str(tmp_path / "settings.toml")

    return write


@pytest.fixture
def source(tmp_path):
    claims = merge_tables(make_claim(1), make_claim(2, intake={"days_requested": 9}))
    return write_tables(tmp_path / "source", **claims)


def test_load_settings_resolves_secrets_from_environment(settings_file, monkeypatch):
    monkeypatch.setenv("CLAIMS_PASSWORD", "made-up-secret")
    settings = load_settings(settings_file(DATABASE_SETTINGS))
    assert settings.database.options["password"] == "made-up-secret"
    assert "made-up-secret" not in repr(settings)
    expected_mapping = TableMapping(
        "audit.measures", {"member_id": "person"}, "measure_no"
    )
    assert settings.tables == {"actions": expected_mapping}
    assert settings.policy == Policy(
        day_limit=15, corrections=Corrections(signed_tenure=True)
    )


@pytest.mark.parametrize(
    ("text", "named"),
    [
        (DATABASE_SETTINGS, "CLAIMS_PASSWORD"),
        ("[database]\nslices = 4", "url"),
        ("[policy]\nday_limt = 3", "day_limt"),
        ("[tables.leafs]\ntable = 'x'", "leafs"),
        ("[tables.leaves]\nsplit_column = 'x'", "'table'"),
        ("output = ", "cannot read"),
    ],
)
def test_error_message_identifies_invalid_setting(
    settings_file, monkeypatch, text, named
):
    monkeypatch.delenv("CLAIMS_PASSWORD", raising=False)
    with pytest.raises(SettingError, match=named):
        load_settings(settings_file(text))


def test_report_command_uses_configured_policy(
    spark, source, settings_file, tmp_path, capsys
):
    settings_path = settings_file(f"source = '{source}'\n[policy]\nday_limit = 5")
    run_time = "2024-01-29T07:00:00-03:00"
    main(
        [
            "report",
            "--settings",
            settings_path,
            "--output",
            str(tmp_path),
            "--run-time",
            run_time,
        ]
    )
    name = "reporte_20240129_100000"
    assert capsys.readouterr().out == f"{name}\t1\t{tmp_path}/reports/{name}\n"


def test_missing_setting_exits_with_error_message(source):
    with pytest.raises(SystemExit, match="missing setting: output"):
        main(["report", "--source", source])


def test_query_command_passes_run_date(spark, source, tmp_path):
    output_path = str(tmp_path / "saved")
    main(
        [
            "query",
            "claim_tenure",
            "--source",
            source,
            "--run-date",
            "2023-03-01",
            "--save",
            output_path,
        ]
    )
    assert to_tuples(spark.read.parquet(output_path).select("tenure_months")) == [
        (2,),
        (2,),
    ]


def test_sql_command_binds_parameters(spark, source, capsys):
    statement = "SELECT sum(days_requested) * 111 AS days FROM intake WHERE days_requested > :least"
    main(["sql", statement, "--source", source, "--set", "least", "3"])
    assert "999" in capsys.readouterr().out


def test_stream_command_processes_available_input(spark, source, tmp_path):
    spark.read.parquet(f"{source}/intake.parquet").write.parquet(
        f"{tmp_path}/feeds/intake"
    )
    main(["stream", "intake-counts", f"{tmp_path}/feeds", "--output", str(tmp_path)])
    counts = IntakeCounts(spark, f"{tmp_path}/intake-counts").read()
    assert to_tuples(counts.select("intake_rows", "total_days")) == [(2, 12)]


@pytest.mark.parametrize(
    ("command", "folder", "open_table"),
    [
        ("backfill", "history", history_table),
        ("worklists", "worklists", Worklists),
        ("ledger", "ledger", SentLedger),
        ("verdicts", "verdicts", CurrentVerdicts),
        ("quarantine", "leaves", lambda *args: ValidatedLeaves(*args).table),
    ],
)
def test_job_command_populates_output_table(
    spark, source, tmp_path, command, folder, open_table
):
    main(
        [
            command,
            "--source",
            source,
            "--output",
            str(tmp_path),
            "--run-date",
            "2024-01-29",
        ]
    )
    assert open_table(spark, f"{tmp_path}/{folder}").read().count() == 2


def test_trained_model_scores_undecided_leaves_in_later_run(spark, source, tmp_path):
    model_path = str(tmp_path / "model")
    output_path = str(tmp_path / "saved")
    scoring_tables = merge_tables(
        make_claim(1), make_claim(3, leave={"decision_code": None})
    )
    main(["train", model_path, "--source", source])
    main(
        [
            "score",
            model_path,
            "--source",
            write_tables(tmp_path / "later", **scoring_tables),
            "--save",
            output_path,
        ]
    )
    ((leave_id, p_adverse),) = to_tuples(spark.read.parquet(output_path))
    assert leave_id == leave_of(3) and 0 < p_adverse < 0.5


def test_queries_command_lists_all_queries_with_descriptions(capsys):
    main(["queries"])
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in entries] == list(QUERIES)


def test_unused_command_lists_superseded_loads_without_deleting_them(
    spark, tmp_path, capsys
):
    table = StoredTable(spark, str(tmp_path), spark.range(1).schema)
    for df in (spark.range(1), spark.range(2)):
        table.replace(df)
    main(["unused", str(tmp_path)])
    assert capsys.readouterr().out.split() == [str(min(tmp_path.iterdir()))]
