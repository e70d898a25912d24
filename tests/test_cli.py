"""End-to-end CLI tests, from importing one owner's CSV files to exporting a report."""

from __future__ import annotations

import json

import pytest

from daybook.cli import main
from daybook.jobs import JOBS
from daybook.schemas import LEDGER
from daybook.sources.text_files import read_csv
from tests.support.compare import assert_rows

# Synthetic exports, with a list and a nullable ID serialized the way pandas writes them.
STATEMENT_CSV = """id,name,date,category,merchant_name,account,amount
a,Cafe,2024-01-05,restaurants,,card,40.0
b,Cafe,2023-01-05,restaurants,,card,9.5
"""
EXPENSES_CSV = """id,date,description,is_payment,cost,category,user_names,net_balance,paid_share,\
owed_share,group_id,group_name
1,2024-01-05,Lunch,False,40.0,restaurants,"['Ada', 'Bo']",30.0,40.0,10.0,12.0,Flat
"""


def test_jobs_command_lists_every_job_with_description(capsys):
    main(["jobs"])
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(listed_jobs) == list(JOBS)


def test_import_run_and_export(spark, tmp_path, data_dir, output_dir, capsys):
    for table, content in {
        "bank_transactions": STATEMENT_CSV,
        "shared_expenses": EXPENSES_CSV,
    }.items():
        (tmp_path / table).write_text(content)
        main(
            [
                "import",
                table,
                str(tmp_path / table),
                "--data-dir",
                data_dir,
                "--set",
                "owner_id",
                "3",
            ]
        )
    (tmp_path / "rules.json").write_text(json.dumps({"share_column": "owed_share"}))

    run_args = [
        "run",
        "reconciled_ledger",
        "--data-dir",
        data_dir,
        "--output-dir",
        output_dir,
    ]
    main(run_args)
    main([*run_args, "--as-of", "2024-01-31", "--rules", str(tmp_path / "rules.json")])
    main(["export", "ledger", str(tmp_path / "export"), "--output-dir", output_dir])
    exported_df = read_csv(spark, str(tmp_path / "export"), LEDGER)
    assert_rows(exported_df.select("owner_id", "id", "amount"), [(3, "a", 10)])

    capsys.readouterr()
    main(["compact", "--output-dir", output_dir])
    assert capsys.readouterr().out.count(f"{output_dir}/ledger/part=") == 1


def test_rejects_option_unsupported_by_job(data_dir):
    with pytest.raises(SystemExit, match="wearable_gaps takes no season"):
        main(
            [
                "run",
                "wearable_gaps",
                "--data-dir",
                data_dir,
                "--season",
                "2023-01-01",
                "today",
            ]
        )


def test_job_that_writes_requires_output_dir(data_dir):
    with pytest.raises(SystemExit, match="needs --output-dir"):
        main(["run", "full_refresh", "--data-dir", data_dir])
