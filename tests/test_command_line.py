import pytest

from tests.support import assert_matches_sql
from tillhouse.__main__ import main
from tillhouse.jobs import find_jobs
from tillhouse.plans.plain_sql import CLEAN_PRODUCTS


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("tillhouse.__main__.create_session", lambda: spark)


def test_job_populates_warehouse_and_writes_output(spark, small_input, tmp_path):
    options = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--output",
        str(tmp_path / "result"),
    ]
    main(["silver_products", small_input, *options])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")), CLEAN_PRODUCTS, small_input
    )
    assert (tmp_path / "warehouse" / "silver" / "products").is_dir()


def test_warehouse_reopens_under_its_original_namespace(
    spark, empty_input, warehouse_dir
):
    options = ["--warehouse", warehouse_dir, "--namespace", "cli"]
    main(["warehouse_full_refresh", empty_input, *options])
    spark.sql("DROP SCHEMA cli_gold CASCADE")
    main(["reopen", warehouse_dir])
    assert spark.table("cli_gold.vw_store_monthly").isEmpty()


def test_rejects_unsupported_job_option(small_input, capsys):
    with pytest.raises(SystemExit):
        main(["tenure_ramp", small_input, "--every", "1 minute"])
    assert "tenure_ramp does not take --every" in capsys.readouterr().err


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and job.__doc__ in help_text
        for name, job in find_jobs().items()
    )
