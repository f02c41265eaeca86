from pyspark.sql import functions as F

from millrace.functions import text


def evaluate(frame, func, values):
    df = frame([(value,) for value in values], "value string")
    return dict(df.select("value", func(F.col("value"))).collect())


def test_comma_items_trims_only_spaces_and_drops_empty_items(frame):
    expected = {
        " a , b,,c d ,": ["a", "b", "c d"],
        "\t1, , 1": ["\t1", "1"],
        " , ": [],
        "": [],
        None: None,
    }
    assert evaluate(frame, text.comma_items, expected) == expected


def test_splits_names_at_last_separator(frame):
    expected = {
        "a.b.c": ["a.b", "c"],
        "plain": ["", "plain"],
        "é.": ["é", ""],
        "": ["", ""],
        None: [None, None],
    }
    actual = evaluate(
        frame,
        lambda name: F.array(
            text.substring_before_last(name, "."), text.substring_after_last(name, ".")
        ),
        expected,
    )
    assert actual == expected


def test_as_count_accepts_only_ascii_digits(frame):
    invalid_values = ["", "-1", "+1", " 1", "1\n", "1.0", "١٢", "9" * 19, None]
    expected = {"007": 7, "9" * 18: 10**18 - 1, **dict.fromkeys(invalid_values)}
    assert evaluate(frame, text.as_count, expected) == expected


def test_is_yes_requires_exact_match_and_never_returns_null(frame):
    expected = {"Y": True, "y": False, "Y ": False, None: False}
    assert evaluate(frame, text.is_yes, expected) == expected
