"""Keys of raw JSON records and column profiles on made-up rows."""

from listening_warehouse.operators.profiles import json_key_report, profile_columns


def test_keys_by_kind_of_value(spark):
    lines = ['{"a": 1, "A": "x", "b": null}', '{"a": 2.5, "a": "twice", "a": 3, "c": {"d": []}}', ' {"\\u0061": true, "e": [{}]} ',
             "[1]", "", " ", None, '{"a": NaN}', '{"a": 1} {"a": 1}', '{"a": ', "{}", '{"a": 1, "A": "x", "b": null}']
    got = json_key_report(spark.createDataFrame([(x,) for x in lines], "line string"), "line", "made-up", ["a", "b"])
    assert got.columns == ["source", "key", "value_type", "records", "loaded"]
    assert {tuple(r)[1:] for r in got.collect()} == {
        ("a", "number", 3, True), ("a", "string", 1, True), ("a", "boolean", 1, True), ("A", "string", 2, False), ("b", "null", 2, True),
        ("c", "object", 1, False), ("e", "array", 1, False)}


def test_profiles_of_odd_values(spark):
    table = spark.createDataFrame([(0.0, "x", None), (-0.0, "  ", None), (float("nan"), "", None), (float("nan"), "X", None), (None, "x", None)],
                                  "number double, text string, nothing int")
    got = {r.column_name: tuple(r)[2:] for r in profile_columns(table, "t").collect()}
    assert got == {"number": (5, 1, 0, 2, 2), "text": (5, 0, 2, 4, 2), "nothing": (5, 5, 0, 0, 0)}
    assert {tuple(r)[2:] for r in profile_columns(table.limit(0), "t").collect()} == {(0, 0, 0, 0, 0)}
