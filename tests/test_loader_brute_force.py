"""The event-log loader against a plain-Python parser of the same rules."""

import json
import math

import pyarrow.parquet as pq
import pytest

from listening_warehouse import jobs, schemas

INT_RANGE = {"int": (-(2 ** 31), 2 ** 31 - 1), "bigint": (-(2 ** 63), 2 ** 63 - 1)}
KINDS = {"IntegerType()": "int", "LongType()": "bigint", "DoubleType()": "double", "StringType()": "string"}


class Bad(Exception):
    pass


def _number_text(value):
    if isinstance(value, str):
        return value.strip() if value.strip() == value else None
    if isinstance(value, bool) or value is None or isinstance(value, (dict, list)):
        return None
    return repr(value)


def coerce(value, kind):
    if value is None:
        return None
    if kind == "string":
        return value if isinstance(value, str) else json.dumps(value, separators=(",", ":"))
    if value == "" and kind != "double":
        return None
    text = _number_text(value)
    try:
        number = float(text) if text is not None else None
    except ValueError:
        number = None
    if number is None or math.isnan(number) or math.isinf(number):
        raise Bad()
    if kind == "double":
        return number
    low, high = INT_RANGE[kind]
    from decimal import Decimal, InvalidOperation
    try:
        exact = Decimal(text)
    except InvalidOperation:
        raise Bad()
    if exact != exact.to_integral_value() or not low <= exact <= high:
        raise Bad()
    return int(exact)


def parse(line, names, kinds):
    if line.strip() == "":
        return "blank", None
    try:
        obj = json.loads(line)
    except ValueError:
        return "bad", None
    if not isinstance(obj, dict) or not line.lstrip().startswith("{"):
        return "bad", None
    try:
        return "ok", tuple(coerce(obj.get(n), kinds[n]) for n in names)
    except Bad:
        return "bad", None


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_quarantining_load_matches_python_parser(spark, data_root, dataset):
    data_dir = f"{data_root}/{dataset}"
    names = schemas.STAGING_EVENTS.fieldNames()
    kinds = {f.name: KINDS[repr(f.dataType)] for f in schemas.STAGING_EVENTS.fields}
    table = pq.read_table(f"{data_dir}/event_log_lines.parquet").to_pylist()
    expected = {}
    for row in table:
        outcome, values = parse(row["line"], names, kinds)
        if outcome == "ok":
            expected[(row["file_path"], row["line_no"])] = values
    got = {(r["file_path"], r["line_no"]): tuple(r[n] for n in names)
           for r in jobs.stage_event_log_quarantine(spark, data_dir).collect()}
    assert set(got) == set(expected)
    differ = [k for k in got if got[k] != expected[k]]
    assert not differ, [(k, got[k], expected[k]) for k in differ[:3]]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_song_file_load_matches_python_parser(spark, data_root, dataset):
    data_dir = f"{data_root}/{dataset}"
    names = schemas.STAGING_SONGS.fieldNames()
    kinds = {f.name: KINDS[repr(f.dataType)] for f in schemas.STAGING_SONGS.fields}
    expected = {}
    for row in pq.read_table(f"{data_dir}/song_files.parquet").to_pylist():
        outcome, values = parse(row["body"], names, kinds)
        if outcome == "ok":
            expected[row["file_path"]] = values
    got = {r["file_path"]: tuple(r[n] for n in names)
           for r in jobs.stage_song_files_quarantine(spark, data_dir).collect()}
    assert set(got) == set(expected)
    differ = [k for k in got if got[k] != expected[k]]
    assert not differ, [(k, got[k], expected[k]) for k in differ[:3]]
