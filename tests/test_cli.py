"""Tests for the command-line interface. All input files are synthetic."""

from __future__ import annotations

import subprocess
import sys
from importlib import resources
from pathlib import Path

import pytest

import martflow
from martflow.cli import main
from tests.helpers import list_files, land, collect_sorted_rows

RETAIL_CONFIG_PATH = str(resources.files("martflow") / "configs" / "retail.yml")


def test_daily_job_runs_from_config_file(workspace):
    land(
        f"{workspace.folder}/in/products",
        "product_id,product_category_name\np1,toys\n,books\n",
    )
    variables = {
        "namespace": workspace.namespace,
        "landing": f"{workspace.folder}/in",
        "checkpoints": workspace.folder,
    }
    variable_args = [f"--set={name}={value}" for name, value in variables.items()]
    main(["daily", RETAIL_CONFIG_PATH, *variable_args, "--only", "products"])
    assert collect_sorted_rows(workspace.read("silver_products"), "product_id") == [
        ("p1",)
    ]


def test_tables_persist_across_cli_processes(spark, tmp_path):
    def run_job(job: str) -> None:
        variable_args = [
            f"--set={name}={tmp_path / name}" for name in ("landing", "checkpoints")
        ]
        conf_args = [
            f"--conf=spark.sql.warehouse.dir={tmp_path}",
            "--conf=spark.master=local[4]",
        ]
        conf_args.append(f"--conf=spark.checkpoint.dir={tmp_path / 'shared'}")
        command = [
            sys.executable,
            "-m",
            "martflow",
            job,
            RETAIL_CONFIG_PATH,
            *variable_args,
            *conf_args,
        ]
        # Reading stdout to EOF also waits for the JVM, which exits shortly after the Python process.
        subprocess.run(
            command,
            cwd=Path(martflow.__file__).parents[1],
            check=True,
            timeout=300,
            stdout=subprocess.PIPE,
        )

    landing_dir = tmp_path / "landing"
    database_dir = tmp_path / "retail.db"
    for entity in ("products", "customers"):
        (landing_dir / entity).mkdir(parents=True)
    orders_csv = "order_id,customer_id,order_status,order_purchase_timestamp\no1,c1,shipped,2024-01-01"
    land(landing_dir / "orders", orders_csv)
    land(
        landing_dir / "order_items",
        "order_id,order_item_id,product_id,price\no1,1,p1,5",
    )
    run_job("refresh")
    land(
        landing_dir / "order_items",
        "coupon,order_id,order_item_id,product_id,price\nX,o1,2,p1,7",
    )
    run_job("refresh")
    assert collect_sorted_rows(
        spark.read.parquet(str(database_dir / "gold_sales_summary__v2")),
        "total_revenue",
    ) == [(12.0,)]
    run_job("compact")
    (compacted_file,) = list_files(database_dir / "silver_order_items__v1")
    assert collect_sorted_rows(
        spark.read.parquet(str(compacted_file)), "price", "coupon"
    ) == [(5.0, None), (7.0, "X")]
    run_job("drop-marts")
    assert {
        table_dir.name.partition("_")[0] for table_dir in database_dir.iterdir()
    } == {"bronze", "silver"}
    assert not any((tmp_path / "shared" / "martflow").iterdir())


def test_query_writes_result_to_output_directory(spark, odd_data, tmp_path):
    main(["query", "monthly_sales", odd_data, "--output", str(tmp_path / "result")])
    assert ("2024-03",) in collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "result")), "order_month"
    )


def test_queries_command_lists_descriptions(capsys):
    main(["queries"])
    assert "average order value per month" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    [
        ["bronze"],
        ["bronze", "absent.yml"],
        ["query", "absent", "data"],
        ["erase-inactive", RETAIL_CONFIG_PATH],
    ],
)
def test_invalid_arguments_exit_with_error_message(arguments, capsys):
    with pytest.raises(SystemExit):
        main(arguments)
    assert "error:" in capsys.readouterr().err
