import json
import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from tests.exports import generate_edge_case_tables, write_export
from tests.sample_shop import populate_raw_zone
from tests.support import RULES
from tillflow import Layer, build_session
from tillflow.cli import main
from tillflow.plans.refresh import run_all
from tillflow.session import session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            # The tests run thousands of tiny queries, so planning and compilation dominate the runtime.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Override Spark session settings for the duration of a test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(session_settings(spark, overrides))


@pytest.fixture
def many_tasks(settings):
    """Disable automatic broadcast joins and partition coalescing so small inputs execute like large ones."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def layer(spark, tmp_path):
    return Layer(spark, str(tmp_path / "layer"))


@pytest.fixture
def command(spark, tmp_path, capsys):
    """Run a CLI subcommand with the named locations under `tmp_path` and return its parsed JSON report."""

    def run_command(name, locations, *options):
        main(
            [
                name,
                *(
                    f"--{location}={tmp_path / location}"
                    for location in locations.split()
                ),
                *options,
            ]
        )
        return json.loads(capsys.readouterr().out or "null")

    return run_command


@pytest.fixture(scope="session")
def lake(spark, tmp_path_factory):
    """Run the full pipeline on the sample shop and return its layers and reported row counts."""
    root = tmp_path_factory.mktemp("lake")
    layers = {
        name: Layer(spark, str(root / name)) for name in ("bronze", "silver", "gold")
    }
    return {
        "counts": run_all(populate_raw_zone(root / "raw"), *layers.values(), RULES),
        **layers,
    }


@pytest.fixture(scope="session")
def shop_export():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the export sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def hostile_export(tmp_path_factory):
    return write_export(
        tmp_path_factory.mktemp("hostile"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_export(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("empty"))
