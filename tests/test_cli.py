import pytest

from reelmart.cli import main
from reelmart.plans.registry import PLANS


def test_list_prints_every_plan_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(PLANS)
    assert all(line.endswith(".") for line in lines)


def test_run_accepts_options_and_writes_output(spark, small_data, tmp_path):
    main(
        [
            "run",
            "biggest_flops",
            small_data,
            "--set",
            "count=2",
            "--set",
            "currency=$",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 2


def test_built_warehouse_rejects_overwrite_and_is_queryable(
    spark, awkward_data, tmp_path, capsys
):
    build_args = ["run", "model_countries", awkward_data, "--warehouse", str(tmp_path)]
    main(build_args)
    with pytest.raises(SystemExit):
        main(build_args)
    assert "modeled.countries exists" in capsys.readouterr().err

    main(["sql", str(tmp_path), "SELECT max(country_name) FROM modeled.countries"])
    assert "mexico" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["run", "nothing", "data"], "there is no plan"),
        (["run", "biggest_flops", "data", "--warehouse", "w"], "writes nothing"),
        (["run", "biggest_flops", "data", "--set", "count"], "expected name=value"),
    ],
)
def test_invalid_arguments_are_reported_before_spark_starts(capsys, arguments, message):
    with pytest.raises(SystemExit):
        main(arguments)
    assert message in capsys.readouterr().err
