import json

import pandas as pd
import pytest
from pyspark.sql.functions import col

from clubflow.operators.columns import ColumnNameError
from clubflow.operators.nested import (
    explode_records,
    explode_with_parents,
    flatten_structs,
    parse_json_records,
    map_to_columns,
    extract_columns_by_header,
)
from clubflow.operators.shapes import find_records, flat_records, count_json_leaves
from tests.helpers import bag, evaluate_expression, make_df

REPORTS = [
    {
        "day": "mon",
        "entity": {
            "name": "club",
            "mediums": [
                {
                    "medium": "video",
                    "channels": [
                        {"id": 1, "size": {"fans": 5}},
                        {"id": 2, "size": {"fans": 6}},
                    ],
                },
                {"medium": "photo", "channels": []},
            ],
        },
    },
    {"day": "tue", "entity": {"name": "club", "mediums": []}},
]
REPORT_SCHEMA = """day string, entity struct<name: string, mediums: array<struct<
    medium: string, channels: array<struct<id: bigint, size: struct<fans: bigint>>>>>>"""


@pytest.mark.parametrize("depth", [None, 0, 1])
def test_flatten_structs_matches_pandas(spark, depth):
    record = {"id": 1, "cost": {"amount": 2, "unit": {"name": "kg"}}, "tags": ["a"]}
    schema = "id bigint, cost struct<amount: bigint, unit: struct<name: string>>, tags array<string>"
    flat_df = flatten_structs(make_df(spark, schema, [record]), ".", depth)
    assert flat_df.toArrow().to_pylist() == pd.json_normalize(
        [record], max_level=depth
    ).to_dict("records")


def test_flatten_structs_raises_on_column_name_collision(spark):
    with pytest.raises(ColumnNameError):
        flatten_structs(spark.sql("SELECT named_struct('b', 1) AS a, 2 AS a_b"))


def test_explode_with_parents_matches_pandas(spark):
    record_path = ["entity", "mediums", "channels"]
    parent_fields = ["day", "entity.name", "entity.mediums.medium"]
    flat_df = explode_with_parents(
        make_df(spark, REPORT_SCHEMA, REPORTS), record_path, parent_fields
    )
    expected = pd.json_normalize(
        REPORTS, record_path, [field.split(".") for field in parent_fields], sep="_"
    )
    assert flat_df.toArrow().to_pylist() == expected.to_dict("records")


def test_missing_parent_field_is_null(spark):
    flat_df = explode_with_parents(
        make_df(spark, REPORT_SCHEMA, REPORTS), ["entity", "mediums"], ["entity.owner"]
    )
    assert bag(flat_df.select("medium", "entity_owner")) == bag(
        [("video", None), ("photo", None)]
    )


def test_invalid_record_or_value_does_not_affect_others(spark):
    records = [
        '{"id":1,"cost":{"n":"2"},"tags":[3,"x"]}',
        None,
        "5",
        "[1]",
        '{"cost":[{"n":9}],"id":"5","tags":7}',
        '{"id":99999999999999999999,"cost":"","ID":6}',
    ]
    exploded_df = explode_records(
        make_df(spark, "records array<string>", [(records,), ([],), (None,)])
    )
    parsed_df = parse_json_records(
        exploded_df, {"id": "bigint", "cost.n": "int", "tags": "array<int>"}
    )
    null_rows = [(record_no, None, None, None) for record_no in (2, 3, 4, 6)]
    assert bag(parsed_df) == bag([(1, 1, 2, [3, None]), (5, 5, None, None), *null_rows])


def test_map_to_columns_creates_one_column_per_key(spark):
    answers = [
        (1, {"a": "1", "A": "2"}),
        (2, {"a": "3", "A": "4", "rare key": "5"}),
        (3, None),
    ]
    df = make_df(spark, "id int, answers map<string,string>", answers)
    wide_df, column_names = map_to_columns(df, "answers", "_value", required=["unseen"])
    assert column_names == {
        "a": "a_value",
        "unseen": "unseen_value",
        "A": "a_value_2",
        "rare key": "rare_key_value",
    }
    assert bag(wide_df) == bag(
        [
            (1, "1", None, "2", None),
            (2, "3", None, "4", "5"),
            (3, None, None, None, None),
        ]
    )
    assert map_to_columns(df, "answers", required=["a"], discover=False)[0].columns == [
        "id",
        "a",
    ]
    many_keys_df = make_df(
        spark, "answers map<string,int>", [({f"q{n}": n for n in range(1005)},)]
    )
    assert map_to_columns(many_keys_df, "answers")[0].first().asDict() == {
        f"q{n}": n for n in range(1005)
    }


def test_columns_are_extracted_by_header_name(spark):
    reports = [
        (["b", "a"], ["1", "2"]),
        (["a", "b", "a"], ["1", "2", "3"]),
        (["a", "b", "a"], ["1"]),
        (None, ["1"]),
    ]
    df = make_df(spark, "headers array<string>, texts array<string>", reports)
    extracted_df = extract_columns_by_header(
        df, col("headers"), col("texts"), {"first": "a", "second": "b"}
    )
    assert bag(extracted_df.select("first", "second")) == bag(
        [("2", "1"), ("3", "2"), ("1", None), (None, None)]
    )


def test_find_records_selects_first_array_in_document_order(spark):
    cases = {
        ' [{"x":1}]': ("", ['{"x":1}']),
        '{"z":[{"x":1}],"a":[{"x":2}]}': ("z", ['{"x":1}']),
        '{"page":{"n":1},"users":{"n":2,"user":[{"x":1}]},"a":[2]}': (
            "users.user",
            ['{"x":1}'],
        ),
        '{"warnings":[],"users":[1]}': ("warnings", []),
        '{"note":"[1]","other":"{\\"a\\":[1]}","users":[2]}': ("users", ["2"]),
        '{"a":{"b":{"c":[1]}}}': ("", ['{"a":{"b":{"c":[1]}}}']),
    }
    result_df = find_records(
        make_df(spark, "sent string, body string", [(body, body) for body in cases])
    )
    assert {
        row.sent: (row.record_path, row.records) for row in result_df.collect()
    } == cases


def test_flat_records_preserves_number_formatting(spark):
    page = '[{"a": {"n": 1.50, "deep": {"z": 1E3, "a": [true, "é\\n"]}}, "e": {}, "s": "x", "v": null}, 7]'
    [[first_record, second_record]] = evaluate_expression(
        spark, "string", [page], lambda text: flat_records(text, ".", 1)
    )
    assert second_record == []
    assert [tuple(field.values()) for field in first_record] == [
        ("a.n", "1.50"),
        ("a.deep", '{"z":1E3,"a":[true,"é\\n"]}'),
        ("s", "x"),
        ("v", None),
    ]


def test_json_leaves_are_counted_at_any_depth(spark):
    document = {
        "a": {"b": 1},
        "a.b": 2.5,
        "list": [["1", None], [], {}],
        "deep": json.loads("[" * 40 + "true" + "]" * 40),
    }
    leaves = count_json_leaves(
        make_df(spark, "body string", [(json.dumps(document),)]), "body", []
    ).collect()
    assert {(leaf["path"], leaf["kind"]): leaf["n_values"] for leaf in leaves} == {
        ("a.b", "number"): 2,
        ("list.[].[]", "string"): 1,
        ("list.[].[]", "null"): 1,
        ("deep" + ".[]" * 40, "boolean"): 1,
    }
