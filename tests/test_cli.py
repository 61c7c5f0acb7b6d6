"""End-to-end tests of the deployment lifecycle through the CLI."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.made_up import (
    SECONDS_PER_DAY,
    make_arrow_table,
    make_csv_line,
    make_df,
    make_message,
    payload,
    make_request,
)
from tillwatch.cli import main
from tillwatch.operators.messages import filter_flagged
from tillwatch.plans.catalog import all_queries
from tillwatch.sources.history import HEADER
from tillwatch.sources.models import NoModelError


def test_pipeline_runs_from_csv_exports_to_report(spark, site, tmp_path, capsys):
    history_dir = tmp_path / "exports"
    requests_path = tmp_path / "requests.parquet"
    history_dir.mkdir()
    (history_dir / "one.csv").write_text(
        "\n".join([HEADER, *(make_csv_line(amount=n % 20) for n in range(200))])
    )
    pq.write_table(
        make_arrow_table(
            "api_requests", [make_request(777, payload(amount=1234567.0))]
        ),
        requests_path,
    )

    def run_cli(command, *options):
        main([command, str(tmp_path / "site"), *map(str, options)], spark)
        return capsys.readouterr().out

    assert "highest id is 0" in run_cli("init")
    with pytest.raises(NoModelError):
        run_cli("score", "--drain")
    assert "Saved history-1" in run_cli(
        "retrain", "--history", tmp_path / "absent", history_dir, "--thorough"
    )
    run_cli("replay", "--history", history_dir, "--key", "history")
    run_cli("ingest", "--requests", requests_path, "--key", "today")
    run_cli("score", "--drain", "--threshold", 100)
    run_cli("archive", "--drain")
    run_cli("compact")
    assert "$1,234,567" in run_cli("report")
    assert "updated" in run_cli("rescore", "--version", "history-1")
    assert "retrained=False" in run_cli("daily")
    assert (site.predictions.read().count(), site.archive.read().count()) == (201, 201)


def test_dead_letters_are_retried_once_and_appear_in_live_metrics(
    spark, site, model, tmp_path, capsys
):
    site.models.add(model)
    messages = [
        make_message(1, payload(amount="54321.0"), 2 * SECONDS_PER_DAY),
        make_message(2, "made-up junk", 2 * SECONDS_PER_DAY),
    ]
    site.incoming.relay(make_df(spark, "raw_messages", messages * 2), "twice")
    for command, *options in (
        ["score", "--drain", "--deduplicate", "--rollover"],
        ["retry"],
        ["retry"],
        ["watch", "--drain", "--metric", "banner"],
    ):
        main([command, str(tmp_path / "site"), *options], spark)
    assert "$54,321" in capsys.readouterr().out
    assert (site.predictions.read().count(), site.unrecoverable.read().count()) == (
        3,
        1,
    )
    assert (
        filter_flagged(site.predictions.read()).count()
        == site.alerts.read().count()
        == site.alert_log.read().count()
        == 1
    )


def test_replays_preserve_all_payments_and_are_idempotent_per_key(
    spark, site, model, tmp_path
):
    site.models.add(model)
    for key in ("a", "b", "a"):
        (tmp_path / key).mkdir(exist_ok=True)
        lines = [make_csv_line(nameorig=f"{key}{n}") for n in range(100)]
        (tmp_path / key / "x.csv").write_text("\n".join([HEADER, *lines]))
        main(
            [
                "replay",
                str(tmp_path / "site"),
                "--history",
                str(tmp_path / key),
                "--key",
                key,
            ],
            spark,
        )
    main(["score", str(tmp_path / "site"), "--drain", "--deduplicate"], spark)
    main(["archive", str(tmp_path / "site"), "--drain", "--log-alerts"], spark)
    assert (
        site.predictions.read().count()
        == site.archive.read().select("nameorig").distinct().count()
        == 200
    )


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in all_queries() if f"`{name}`" not in query_docs] == []


def test_queries_are_listed_and_run_by_name(spark, small_data, tmp_path, capsys):
    main(["queries"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
    main(
        ["query", "recent_alerts", small_data, "--output", str(tmp_path / "out")], spark
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 100
