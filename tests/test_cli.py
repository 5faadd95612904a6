import pytest

from lineflow import cli
from lineflow.sources.warehouse import Warehouse
from lineflow.tables import MODEL_RUNS, PRODUCTION_MODELS
from tests.support import values


def test_backfill_train_and_promote_run_in_sequence(spark, small_dir, tmp_path, capsys):
    for command in (
        f"features-backfill --input {small_dir} --date-to 2026-04-11 --refresh-unlabelled",
        "train --trees 3 --learning-rate 0.5",
        "promote --model-scope player_points --version 1",
    ):
        cli.main(f"{command} --sport NBA --output {tmp_path}".split(), spark)
    assert "baseline" in capsys.readouterr().out
    warehouse = Warehouse(spark, tmp_path)
    assert values(warehouse.read(PRODUCTION_MODELS), "model_scope") == ["player_points"]
    assert '"trees": 3' in warehouse.read(MODEL_RUNS).first().parameters


def test_report_is_saved_as_parquet(spark, small_dir, tmp_path):
    output_path = f"{tmp_path}/upcoming"
    command = f"report upcoming_games --input {small_dir} --today 2026-04-01 --save {output_path}"
    cli.main(command.split(), spark)
    assert min(values(spark.read.parquet(output_path), "commence_time")).month == 4


@pytest.mark.parametrize(
    "options", ["--sport NHL --game-date 2026-04-12", "--sport NBA"]
)
def test_rejects_invalid_or_missing_options(options):
    with pytest.raises(SystemExit, match="2"):
        cli.main(f"score --output unused {options}".split())
