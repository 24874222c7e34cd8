"""Test that the CLI passes its options to the jobs."""

import pytest

from claimworks import cli
from tests.helpers import connect_duckdb, read_csv_with_python, values


@pytest.mark.usefixtures("spark")
def test_cli_passes_options_to_jobs(sample, tmp_path, capsys):
    options = [
        "--input",
        sample,
        "--as-of",
        "2024-02-29",
        "--save",
        str(tmp_path),
        "--format",
        "csv",
    ]
    cli.main(["monthly_claim_volume", *options])
    months = read_csv_with_python(tmp_path / "monthly_claim_volume")
    assert [month["month_name"] for month in months] == ["January", "February"]

    cli.main(
        [
            "refresh_dashboard",
            "--input",
            sample,
            "--output",
            str(tmp_path),
            "--show",
            "1",
        ]
    )
    assert (
        "first_pass_rate" in capsys.readouterr().out
        and (tmp_path / "dashboard").is_dir()
    )

    cli.main(
        [
            "sql",
            "--input",
            sample,
            "--statement",
            "SELECT count(*) AS insurers FROM payers",
        ]
    )
    assert "insurers" in capsys.readouterr().out


def test_measures_reads_dimensions_and_filter_from_options_file(
    spark, sample, tmp_path
):
    options_file = tmp_path / "options.txt"
    options_file.write_text("--measures=total_paid\n--by\n--where=provider_type = 'NP'")
    cli.main(
        ["measures", f"@{options_file}", "--input", sample, "--save", str(tmp_path)]
    )
    expected = connect_duckdb(sample).sql(
        "SELECT sum(total_paid_amount)::VARCHAR FROM claims JOIN providers USING (provider_key) "
        "WHERE provider_type = 'NP'"
    )
    assert values(spark.read.parquet(str(tmp_path / "measures"))) == expected.fetchall()


def test_star_view_and_write_jdbc_accept_table_option(spark, sample, tmp_path):
    common_options = [
        "--input",
        sample,
        "--save",
        str(tmp_path),
        "--table",
        "providers",
    ]
    cli.main(["star_view", *common_options, "--attributes", "location.city"])
    cli.main(["write_jdbc", *common_options, "--batch-size", "7", "--connections", "2"])
    for command, statement in {
        "star_view": "SELECT provider_key, city FROM providers NATURAL LEFT JOIN locations",
        "write_jdbc": "SELECT *, NULL AS tax_id FROM providers",
    }.items():
        expected = (
            connect_duckdb(sample).sql(statement).order("provider_key").fetchall()
        )
        assert values(spark.read.parquet(str(tmp_path / command))) == expected


@pytest.mark.usefixtures("spark")
def test_expect_empty_fails_when_check_returns_rows(sample, empty):
    cli.main(["check_contract_ratios", "--input", empty, "--expect-empty"])
    with pytest.raises(SystemExit, match="returned rows"):
        cli.main(["check_contract_ratios", "--input", sample, "--expect-empty"])
