"""Tests for column expressions against hand-computed expected values."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from nextbuy.functions.lists import list_ndcg, pad_with_first, pad_with_last
from nextbuy.functions.parsing import is_json_object, parse_integer, parse_number
from nextbuy.functions.text import site_language, tokens
from nextbuy.functions.times import (
    parse_event_time,
    utc_offset,
    whole_seconds,
    within_day,
)
from nextbuy.functions.vectors import cosine_similarity, l2_normalize
from nextbuy.scratch import literal_table


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(column_fn, data_type, values):
        df = literal_table(spark, [(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(column_fn(col("x"))).collect()]

    return evaluate_expression


def test_parse_event_time_drops_fractional_seconds_and_offset(evaluate):
    invalid = [
        "2023-02-30T10:00:00.000-0400",
        "2023-03-07",
        "2023-03-07 10:00:00",
        "",
        None,
    ]
    texts = ["2023-03-12T02:30:44.999-0400", *invalid]
    assert evaluate(parse_event_time, "string", texts) == [
        datetime(2023, 3, 12, 2, 30, 44),
        *[None] * 5,
    ]
    assert evaluate(utc_offset, "string", texts) == [
        "-0400",
        "-0400",
        None,
        None,
        None,
        None,
    ]


def test_whole_seconds_floors_timestamps_before_and_after_epoch(evaluate):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 900000),
        datetime(1970, 1, 1, 0, 0, 0, 100000),
    ]
    before, after = evaluate(whole_seconds, "timestamp_ntz", timestamps)
    assert after - before == 1


def test_within_day_returns_seconds_modulo_one_day(evaluate):
    assert evaluate(within_day, "long", [86405, -5, 0, None]) == [5, 86395, 0, None]


def test_site_language_falls_back_to_site_code(evaluate):
    assert evaluate(site_language, "string", ["MLB1", "MLM-X", "MLA9", "ml", None]) == [
        "pt",
        "es",
        "MLA",
        "ml",
        None,
    ]


def test_tokens_preserve_accents_and_decimal_numbers(evaluate):
    token_lists = evaluate(tokens, "string", ["Pneu TÊNIS 2,75-18, a.b", None])
    assert token_lists == [["pneu", "tênis", "2,75", "18", "a", "b"], []]


def test_very_long_number_is_a_single_token(evaluate):
    text = ",".join("1" * 200_000)
    assert evaluate(tokens, "string", [text]) == [[text]]


def test_l2_normalize_leaves_zero_vector_unchanged(evaluate):
    assert evaluate(l2_normalize, "array<float>", [[3, 4], [0, 0]]) == [
        [0.6, 0.8],
        [0, 0],
    ]


def test_cosine_similarity_is_zero_for_zero_vector(evaluate):
    similarities = evaluate(
        lambda x: cosine_similarity(x, lit([2.0, 0.0])),
        "array<double>",
        [[3, 4], [-1, 0], [0, 0]],
    )
    assert similarities == pytest.approx([0.6, -1, 0])


def test_pads_arrays_with_last_or_first_element(evaluate):
    arrays = [[1, 2], [1, 2, 3, 4], []]
    assert evaluate(lambda x: pad_with_last(x, 4), "array<long>", arrays) == [
        [1, 2, 2, 2],
        [1, 2, 3, 4],
        [None] * 4,
    ]
    assert evaluate(lambda x: pad_with_first(x, 4), "array<long>", arrays) == [
        [1, 2, 1, 1],
        [1, 2, 3, 4],
        [None] * 4,
    ]


def test_ndcg_is_normalized_by_ideal_order_of_same_list(evaluate):
    prefixes = [[13], [1], [0, 13], [1, 13], [0] * 9 + [13], []]
    relevance_lists = [prefix + [0] * (10 - len(prefix)) for prefix in prefixes]
    expected = [1, 1, 0.630930, 0.675089, 0.289065, 0]
    assert evaluate(
        lambda _: list_ndcg("x"), "array<int>", relevance_lists
    ) == pytest.approx(expected, abs=1e-6)


def test_is_json_object_requires_exactly_one_complete_object(evaluate):
    valid = ["{}", ' {"a": [1, {"b": "}"}]} ', '{"seal": {"x": 1}}', '{"a": 1, "a": 2}']
    # These inputs are deliberately malformed or are not JSON objects.
    invalid = ["", "null", "[{}]", '"{}"', "{} x", "{}{}", "{},{}", "{}]"]
    invalid += ['{"a": 1', "{'a': 1}", '{"a": NaN}', r'{"a": "\q"}']
    assert evaluate(is_json_object, "string", valid + invalid) == [True] * len(
        valid
    ) + [False] * len(invalid)


def test_numbers_are_parsed_strictly(evaluate):
    assert evaluate(
        parse_integer, "string", ["12", "-3", "12.0", "1e3", "9" * 20, "7\n"]
    ) == [12, -3, *[None] * 4]
    texts = ["12.50", "1e2", ".5", "1.299,90", "", "NaN", "Infinity", "1e999", "5d"]
    assert evaluate(parse_number, "string", texts) == [12.5, 100, 0.5, *[None] * 6]
