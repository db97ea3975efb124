"""End-to-end CLI tests, from indexing to querying the results."""

from uuid import uuid4

import pytest

from chaintally import cli
from chaintally.plans.defaults import NEW_TOKEN, START_BLOCK
from tests.support import rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_index_then_query(spark, sample_dir, tmp_path, capsys):
    index_dir = str(tmp_path / "index")
    token_args = ["--contract", NEW_TOKEN, "--start-block", str(START_BLOCK)]
    cli.main(["index", *token_args, "--data", sample_dir, "--target", index_dir])
    assert "inserted=" in capsys.readouterr().out

    def run_cli(*arguments: str) -> list[tuple]:
        output_dir = str(tmp_path / uuid4().hex)
        cli.main([*arguments, "--output", output_dir])
        return rows(spark.read.parquet(output_dir))

    def run_sql(statement: str) -> list[tuple]:
        return run_cli("sql", statement, "--target", index_dir)

    from_balances = "FROM current_token_balances"
    assert run_sql(f"SELECT sum(current_balance) {from_balances}") == [(0,)]
    top_holders = run_sql(
        f"SELECT address {from_balances} ORDER BY current_balance DESC LIMIT 3"
    )
    assert top_holders == run_sql(
        "SELECT address FROM top_1000_holders WHERE rank <= 3"
    )
    recomputed_balances = run_cli("run", "current_token_balances", "--index", index_dir)
    holders = [
        (address,) for address, _, balance in recomputed_balances if int(balance) > 0
    ]
    assert (
        run_sql(f"SELECT address {from_balances} WHERE current_balance > 0") == holders
    )
    assert run_sql("SELECT counts.inserted FROM runs") == run_sql(
        "SELECT count(*) FROM events"
    )
    assert run_cli("run", "total_supply_at", "--index", index_dir, "--data", sample_dir)
    with pytest.raises(ValueError, match="account_probes"):
        run_cli("run", "total_supply_at", "--index", index_dir)


def test_run_writes_output(spark, sample_dir, tmp_path):
    output_dir = str(tmp_path / "holders")
    cli.main(["run", "top_1000_holders", "--data", sample_dir, "--output", output_dir])
    assert spark.read.parquet(output_dir).count() == 1000


def test_report_rejects_target_option(sample_dir, tmp_path):
    with pytest.raises(SystemExit, match="maintains no tables"):
        cli.main(
            ["run", "top_1000_holders", "--data", sample_dir, "--target", str(tmp_path)]
        )


def test_plans_are_listed_with_descriptions(capsys):
    cli.main(["plans"])
    assert "largest current balances" in capsys.readouterr().out
