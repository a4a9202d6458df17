from pathlib import Path

import pytest

from headworks.cli import main, summary
from headworks.jobs import JOBS
from tests.support import TINY, get_latest_revision


def test_list_prints_all_jobs_with_descriptions(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    )
    assert descriptions.keys() == JOBS.keys()
    assert all(text.endswith(".") for text in descriptions.values())


def test_job_catalog_is_up_to_date():
    catalog = (Path(__file__).parents[1] / "JOBS.md").read_text(encoding="utf-8")
    assert [
        name
        for name, job in JOBS.items()
        if f"`{name}`" not in catalog or summary(job) not in catalog
    ] == []


def test_run_writes_outputs_and_locate_finds_them(spark, output, capsys):
    main(
        [
            "run",
            "infra_city_summary",
            "covid_supply_comparison",
            "--input",
            TINY,
            "--output",
            output,
            "--show",
            "1",
        ]
    )
    assert "avg_hours_covid" in capsys.readouterr().out
    assert (
        spark.read.parquet(
            str(get_latest_revision(output, "tables", "covid_supply_comparison"))
        ).count()
        == 1
    )

    main(["locate", "csv", "infra_city_summary", "--output", output])
    assert capsys.readouterr().out.strip() == str(
        get_latest_revision(output, "csv", "infra_city_summary")
    )
    with pytest.raises(SystemExit, match="has no csv/nothing"):
        main(["locate", "csv", "nothing", "--output", output])


def test_train_until_sets_cutoff_and_rerun_supersedes_previous_revision(
    spark, output, capsys
):
    for year in (2022, 2021):
        main(
            [
                "run",
                "demand_model_holdout",
                "--input",
                TINY,
                "--output",
                output,
                "--train-until",
                str(year),
            ]
        )
        holdout_df = spark.read.parquet(
            str(get_latest_revision(output, "tables", "demand_model_holdout"))
        )
        assert {row.date.year for row in holdout_df.collect()} == {year + 1}
    main(["superseded", "--output", output])
    assert (
        f"{output}/tables/demand_model_holdout/revision=00000001"
        in capsys.readouterr().out.split()
    )
