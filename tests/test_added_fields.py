"""Check added fields in silver against the same files parsed with the Python standard library."""

import csv
import json
import re

import pyarrow.parquet as pq
import pytest

from tests.support import collect_rows
from tillflow.queries.silver import silver_added_fields
from tillflow.schemas import SOURCES


def parse_records(content, source):
    if source.file_format == "csv":
        rows = list(
            csv.reader(line for line in re.split("\r?\n", content) if line.strip(" "))
        )
        return [
            {name: value for name, value in zip(rows[0], fields) if value}
            for fields in rows[1:]
        ]
    try:
        document = json.loads(content, parse_int=str, parse_float=str)
    except ValueError:
        return []
    return document if isinstance(document, list) else [document]


def flatten_fields(path, value):
    if isinstance(value, dict):
        return [
            leaf
            for key, child in value.items()
            for leaf in flatten_fields(f"{path}.{key}", child)
        ]
    if isinstance(value, list):
        return [
            leaf
            for index, child in enumerate(value)
            for leaf in flatten_fields(f"{path}[{index}]", child)
        ]
    return (
        []
        if value is None
        else [(path, json.dumps(value) if isinstance(value, bool) else value)]
    )


@pytest.mark.parametrize("export", ["shop_export", "hostile_export"])
def test_stores_all_added_fields_of_latest_valid_records(spark, request, export):
    export_dir = request.getfixturevalue(export)
    files = pq.read_table(f"{export_dir}/landing_files.parquet").to_pylist()
    files.sort(key=lambda file: (file["landed_at"], file["file_path"]))
    expected = []
    for source in SOURCES:
        contents = (
            file["content"] for file in files if file["source_name"] == source.name
        )
        records = (
            record for content in contents for record in parse_records(content, source)
        )
        latest_by_key = {
            record[source.key]: record
            for record in records
            if None not in map(record.get, source.critical)
        }
        for record_id, record in latest_by_key.items():
            added_fields = record.keys() - source.columns.keys()
            expected += [
                (source.name, record_id, *leaf)
                for name in added_fields
                for leaf in flatten_fields(name, record[name])
            ]
    assert expected and collect_rows(silver_added_fields(spark, export_dir)) == sorted(
        expected
    )
