"""End-to-end tests for the CLI commands."""

import subprocess
import sys
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from foliolake import cli
from foliolake.sources.scratch import get_shared_folder
from tests.builders import (
    make_arrow_table,
    list_data_files,
    june,
    load,
    local_path,
    make_notification,
    page,
    raw,
    record,
    run,
    write_external_day_file,
    write_table,
)


@pytest.fixture
def command(spark, tmp_path, monkeypatch):
    """Return a function that runs a CLI command against a per-test lake, using the shared Spark session."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    lake_args = ["--lake", str(tmp_path / "lake"), "--table", f"cli_{uuid.uuid4().hex}"]
    return lambda *args: cli.main([*map(str, args), *lake_args])


def answer(command, tmp_path, query, *options):
    output_path = tmp_path / uuid.uuid4().hex
    command("sql", query, "--output", output_path, *options)
    return sorted(tuple(row.values()) for row in pq.read_table(output_path).to_pylist())


def test_missing_lake_argument_exits_with_error():
    args = [sys.executable, "-m", "foliolake", "ingest", "--pages", "somewhere"]
    result = subprocess.run(
        args,
        cwd=Path(cli.__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=120,
    )
    assert result.returncode == 2
    assert "--lake" in result.stderr


def test_nonexistent_lake_is_not_treated_as_empty(command):
    with pytest.raises(SystemExit, match="no raw layer"):
        command("refine-day", "--job-name", "evening", "--date", "2024-06-12")


def test_ingest_refine_and_query_end_to_end(command, tmp_path, caplog):
    write_table(tmp_path, "raw_snapshots", [raw(11, "A", "1,0")])
    write_table(
        tmp_path,
        "portfolio_pages",
        [page(1, 1, [record("A", "3,0"), record("B", "5,0")])],
    )
    command("import", "--snapshots", tmp_path / "raw_snapshots.parquet")
    command("ingest", "--pages", tmp_path / "portfolio_pages.parquet")
    command("refine-day", "--job-name", "evening", "--date", "2024-06-12")

    assert "output_rows=2, lookback_rows=3" in caplog.text
    assert (tmp_path / "lake/refined/data_pregao=2024-06-12/ticker=A").is_dir()
    with pytest.raises(SystemExit, match="1 published days differ"):
        command("verify")
    query = "SELECT ticker, media_movel_part_7d FROM refined WHERE ticker = :ticker"
    assert answer(command, tmp_path, query, "--param", "ticker=A") == [("A", 2.0)]


def test_batch_and_streaming_commands_run(command, tmp_path):
    inputs = {
        "portfolio_pages": [page(1, 1, ["A"])],
        "snapshot_redeliveries": [raw(11, "B")],
        "object_notifications": [make_notification(1, ["raw/dt=2024-06-12/a.parquet"])],
        "refine_runs": [run(1, "2024-06-11", "FAILED")],
    }
    for name, rows in inputs.items():
        write_table(tmp_path, name, rows)
    pages, redeliveries, notifications, runs = (
        tmp_path / f"{name}.parquet" for name in inputs
    )
    command("daily-load", "--pages", pages)
    command("redeliver", "--redeliveries", redeliveries)
    command("store-requests", "--notifications", notifications)
    command("refine-requested", "--notifications", notifications, "--cascade")
    command("resume", "--runs", runs)
    for job in ("compact", "validate", "constituents", "publish-latest"):
        command(job)
    assert answer(command, tmp_path, "SELECT ticker FROM refined") == [("A",)]
    command("stream", "refine")
    command("stream", "requests", "--notifications", notifications)
    assert answer(command, tmp_path, "SELECT ticker FROM refined") == [("A",), ("B",)]


def test_backfill_of_one_index_folder_preserves_other_indexes(command, tmp_path):
    schema = "codigo STRING, acao STRING, tipo STRING, participacao STRING, qtd_teorica STRING"
    for bucket, day in {"alpha": 11, "beta": 12}.items():
        partition_dir = tmp_path / bucket / f"dt=2024-06-{day}"
        partition_dir.mkdir(parents=True)
        pq.write_table(
            make_arrow_table(schema, [("A", "ACME", "ON", "1.5", "10")]),
            partition_dir / "a.parquet",
        )
        command(
            "backfill",
            "--index-folder",
            f"{bucket}={partition_dir.parent}",
            "--numbers",
            "plain",
        )
    assert answer(command, tmp_path, "SELECT bucket, percentual_part FROM refined") == [
        ("alpha", 1.5),
        ("beta", 1.5),
    ]


def test_number_format_applies_to_constituents_and_reports(
    spark, command, tmp_path, caplog
):
    write_table(tmp_path, "raw_snapshots", [raw(12, "A", "2.5"), raw("oops", "A")])
    command("import", "--snapshots", tmp_path / "raw_snapshots.parquet")
    assert "stored_rows=1, rows_with_invalid_date=1" in caplog.text
    command("constituents", "--numbers", "plain")
    assert pq.read_table(tmp_path / "lake/constituent_states")[
        "percentual_part"
    ].to_pylist() == [2.5]

    options = [
        "--data",
        str(tmp_path / "lake"),
        "--numbers",
        "plain",
        "--output",
        str(tmp_path / "top"),
    ]
    cli.main(["query", "top_constituents", *options])
    assert pq.read_table(tmp_path / "top")["weight"].to_pylist() == [2.5]
    with pytest.raises(SystemExit, match="is neither"):
        cli.main(["query", "refine_day", *options])


def test_named_query_prints_rows_and_cleans_up_temp_files_and_tables(
    spark, odd_data, monkeypatch, capsys
):
    def list_scratch_paths_and_tables():
        return set(local_path(get_shared_folder(spark)).iterdir()), {
            table.name for table in spark.catalog.listTables()
        }

    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    before = list_scratch_paths_and_tables()
    cli.main(["query", "missing_session_gaps", "--data", odd_data])
    assert "never-loaded" in capsys.readouterr().out
    cli.main(["query", "catalog_register", "--data", odd_data])
    cli.main(["query", "redelivery_diff", "--data", odd_data])
    assert list_scratch_paths_and_tables() == before


def test_named_query_accepts_params_and_reads_from_lake(
    spark, new_lake, monkeypatch, tmp_path
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    lake = load(new_lake(), [raw(3, "007"), raw(12, "B")])
    output_path = tmp_path / "answer"
    query_args = ["query", "lookback_filter", "--data", lake.root]
    cli.main([*query_args, "--param", "day=2024-06-05", "--output", str(output_path)])
    assert [tuple(row.values()) for row in pq.read_table(output_path).to_pylist()] == [
        (*raw(3, "007"), june(3))
    ]
    with pytest.raises(SystemExit, match="no option date; it has: day"):
        cli.main([*query_args, "--param", "date=2024-06-05"])


def test_daily_load_continues_after_migrating_existing_installation(
    command, tmp_path, capsys
):
    write_external_day_file(
        tmp_path / "alpha/raw", june(11), "STRING", "STRING", [("A", "1,0", "10")]
    )
    write_external_day_file(
        tmp_path / "old", june(10), "STRING", "STRING", [("A", "2.5", "10")]
    )
    write_table(tmp_path, "portfolio_pages", [page(1, 1, [record("A", "4,0")])])
    root_args = [
        "--root",
        f"alpha={tmp_path / 'alpha'}",
        "--root-tables",
        f"cli_{uuid.uuid4().hex}",
    ]
    command("import-history", "--source", f"plain:alpha={tmp_path / 'old'}")
    command("take-over", *root_args)
    command("daily-load", "--pages", tmp_path / "portfolio_pages.parquet", *root_args)
    for job in ("recover", "verify", "validate", "files", "changes"):
        command(job)
    assert "|1            |alpha |2024-06-12|" in capsys.readouterr().out
    assert answer(command, tmp_path, "SELECT media_movel_part_7d FROM refined") == [
        (1.75,),
        (2.5,),
        (2.5,),
    ]
    partition_dirs = {
        file.rpartition("/")[0]
        for file in list_data_files(str(tmp_path / "alpha/refined"))
    }
    assert partition_dirs == {
        "data_pregao=2024-06-11/ticker=A",
        "data_pregao=2024-06-12/ticker=A",
    }


def test_bad_load_can_be_inspected_and_rolled_back(command, tmp_path):
    def run_report(columns, *args):
        output_path = tmp_path / uuid.uuid4().hex
        command(*args, "--output", output_path)
        return sorted(
            tuple(row.values())
            for row in pq.read_table(output_path, columns=columns).to_pylist()
        )

    for ticker in ("GOOD", "BAD"):
        write_table(tmp_path / ticker, "raw_snapshots", [raw(12, ticker)])
        command("import", "--snapshots", tmp_path / ticker / "raw_snapshots.parquet")
    [(_, loaded_at), _] = run_report(["version", "decided_at"], "commits")
    assert run_report(["codigo", "change_type"], "diff", "--version", 1) == [
        ("BAD", "added"),
        ("GOOD", "removed"),
    ]
    with pytest.raises(SystemExit, match="Nothing was loaded"):
        command("roll-back", "--version", "1999-01-01")
    command("roll-back", "--version", loaded_at.isoformat())
    assert answer(command, tmp_path, "SELECT ticker FROM refined") == [("GOOD",)]
    assert run_report(["codigo"], "as-of", "--version", 2) == [("BAD",)]
