"""End-to-end tests for the command-line interface."""

import pytest

from tallyveil import cli
from tallyveil.models.address import ADDRESS_ANNOTATIONS
from tallyveil.storage.target import Target
from tests.support import drop_catalog_entries, to_tuples


@pytest.fixture
def command(spark, target, monkeypatch, capsys):
    monkeypatch.setattr(cli, "start_session", lambda: spark)

    def run(*args):
        status = cli.main([*args, "--root", target.root, "--target", target.name])
        captured = capsys.readouterr()
        return status, captured.out + captured.err

    return run


def test_build_check_publish_and_describe(spark, command, target, awkward_dir):
    other_target = Target(spark, f"{target.name}_other", target.root)
    status, output = command("build", "--sources", awkward_dir)
    assert status == 0
    assert "int_orders_with_items" in output
    assert (len(target.relations()), other_target.relations()) == (10, [])
    assert target.version("address").annotations.tags == ADDRESS_ANNOTATIONS.tags
    for name in map(target.qualified, target.relations()):
        assert spark.catalog.getTable(name).description
        assert all(column.description for column in spark.catalog.listColumns(name))

    drop_catalog_entries(target)
    assert command("check")[0] == cli.EXIT_CHECKS_FAILED
    drop_catalog_entries(target)
    assert command("publish", "address", "--views", "--roles", "SECURE_LEVEL_0")[0] == 0
    assert (
        "city string [masking_policy_secure_level_1 = mask_hash]"
        in command("describe")[1]
    )


def test_invalid_arguments_exit_with_error(command, awkward_dir):
    status, output = command("build", "--sources", awkward_dir, "--select", "nonsense")
    assert status == cli.EXIT_ERROR
    assert "unknown models ['nonsense']" in output
    assert command("seed", f"{awkward_dir}/nowhere")[0] == cli.EXIT_ERROR


def test_seed_with_type_override(command, target, tmp_path):
    (tmp_path / "codes.csv").write_text("id,code\n1,007\n")
    assert (
        command("seed", str(tmp_path), "--name", "codes", "--type", "code", "string")[0]
        == 0
    )
    assert to_tuples(target.read("codes")) == [(1, "007")]


def test_list_and_run_job_and_save_result(command, target, awkward_dir, capsys):
    assert cli.main(["jobs"]) == 0
    assert "source_scan" in capsys.readouterr().out
    assert (
        command("run", "source_scan", "--sources", awkward_dir, "--save-as", "scan")[0]
        == 0
    )
    assert target.read("scan").count() == 5


def test_compact_table_update_tags_and_erase_accounts(command, target, awkward_dir):
    assert command("run", "address_upsert_tagged", "--sources", awkward_dir)[0] == 0
    assert command("compact", "current_address")[0] == 0
    tag = ADDRESS_ANNOTATIONS.tags["city"]
    assert (
        command("tag", "current_address", "--set", "country", *tag, "--remove", "fax")[
            0
        ]
        == 0
    )
    assert command("erase", "--sources", awkward_dir)[0] == 0
    tags = target.version("current_address").annotations.tags
    assert (tags["country"], "fax" in tags) == (tag, False)
    assert target.read("current_address").filter("account_id = 1").isEmpty()
    status, output = command("traces")
    assert status == 0 and "no traces" in output


def test_build_accepts_materializations_and_declared_tags(command, target, awkward_dir):
    options = (
        "--select",
        "stg_nations",
        "--materialize",
        "stg_nations",
        "table",
        "--declared-tags",
    )
    status, output = command("build", "--sources", awkward_dir, *options)
    assert (status, target.version("stg_nations").query) == (0, None)
    assert "tables written: ['stg_nations']" in output
