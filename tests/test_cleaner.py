"""End-to-end tests for ``Cleaner``. The corrupted texts are synthetic."""

import pytest
from pyspark.errors import PySparkException

from labelmill.functions.contractions import ENGLISH_EXPANSIONS
from labelmill.functions.rules import RegexRule
from labelmill.operators.cleaning import Cleaner
from labelmill.operators.filters import filter_splits
from labelmill.sources.tables import read_table
from tests import brute_force
from tests.awkward import generate_edge_case_texts
from tests.support import create_df, collect_ordered_by_id, physical_plan, texts

CLEANING_CASES = [
    ("im feeling\t GREAT today!!!", "i am feeling great today!", "ok"),
    ("im feeling\t GREAT today!!!", "i am feeling great today!", "ok"),
    (None, "", "empty"),
    (" \t\n ", "", "empty"),
    ("wow" + "!" * 20, "wow!", "too_short"),
    ("i dont like it", "i do not like it", "ok"),
    ("i  m feeling fine", "i m feeling fine", "ok"),
    ("x" * 14, "x" * 14, "too_short"),
    ("x" * 15, "x" * 15, "ok"),
    ("x" * 300, "x" * 300, "ok"),
    ("x" * 298 + ",z", "x" * 298 + ", z", "too_long"),
    ("😊" * 14, "😊" * 14, "too_short"),
]


def test_length_is_validated_after_cleaning(spark):
    df = texts(spark, [raw for raw, _, _ in CLEANING_CASES])
    assert (
        collect_ordered_by_id(Cleaner().validate(df), "text", "clean_text", "status")
        == CLEANING_CASES
    )
    valid_texts = [cleaned for _, cleaned, status in CLEANING_CASES if status == "ok"]
    assert collect_ordered_by_id(Cleaner().clean(df), "text") == valid_texts


def test_cleaning_matches_python_reference(spark):
    values = generate_edge_case_texts(5_000)
    expected = [brute_force.clean(value, ENGLISH_EXPANSIONS) for value in values]
    df = texts(spark, values).repartition(4)
    assert collect_ordered_by_id(Cleaner().normalize(df), "text") == expected
    assert [
        stages[-1] for stages in collect_ordered_by_id(Cleaner().trace(df), "stages")
    ] == expected


@pytest.mark.parametrize("unit", ["i dont, ", "é", "a'", " ", "?!"])
def test_very_long_text_is_fully_cleaned(spark, unit):
    text = unit * 200_000 + " im done"
    cleaned = Cleaner().normalize(texts(spark, [text]).repartition(1)).first().text
    assert cleaned == brute_force.clean(text, ENGLISH_EXPANSIONS)


def test_casts_column_to_string_and_drops_blanks_regardless_of_length_bounds(spark):
    df = create_df(
        spark, [(1, 3.5), (2, float("nan")), (3, None)], "id long, `a.b` double"
    )
    assert list(map(tuple, Cleaner(min_len=0).clean(df, "a.b").collect())) == [
        (1, "3. 5")
    ]


def test_custom_rules_replace_default_rules(spark):
    cleaner = Cleaner(rules=[RegexRule("isnt", "isn't")])
    assert (
        cleaner.normalize(texts(spark, ["im sure it isnt"])).first().text
        == "im sure it is not"
    )


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        (" ", "Nothing is left"),
        ("short", "has 5 characters"),
        ("x" * 31, "not 10 to 30"),
    ],
)
def test_strict_validation_raises_with_reason(spark, text, complaint):
    cleaner = Cleaner(min_len=10, max_len=30)
    assert cleaner.validate(texts(spark, ["long enough"]), strict=True).count() == 1
    with pytest.raises(PySparkException, match=complaint):
        cleaner.validate(texts(spark, ["long enough", text]), strict=True).count()


def test_cleaning_runs_in_one_native_stage_without_repeated_evaluation(
    spark, small_tables, capsys
):
    cleaned_df = Cleaner().clean(read_table(spark, small_tables, "examples"))
    plan = physical_plan(filter_splits(cleaned_df, "test").select("text"), capsys)
    assert "Exchange" not in plan and "Python" not in plan and "from_json" not in plan
    assert plan.count("regexp_extract_all") == 2
    assert "EqualTo(split,test)" in plan and "struct<split:string,text:string>" in plan
