from decimal import Decimal

from millrace.jobs.files import TEXT_CLAIM_SCHEMA, TYPED_CLAIM_SCHEMA
from millrace.sources.delimited import (
    LINE_COLUMN,
    extract_numbered_lines,
    parse_lines,
    find_rejected_lines,
    parse_valid_lines,
)
from tests.support import to_multiset, utc


def make_claim_line(claim_id="1", amount="", opened_at=""):
    return "\x1c".join([claim_id, "", " x ", "NA", amount, opened_at, '"quoted'])


def test_line_numbers_count_empty_lines(frame):
    files_df = frame(
        [("f", b"a\r\n\r\n\nb\rc\n d"), ("empty", b"")],
        "file_path string, file_bytes binary",
    )
    assert to_multiset(extract_numbered_lines(files_df)) == to_multiset(
        [("f", 1, "a"), ("f", 4, "b\rc"), ("f", 5, " d")]
    )


def test_missing_fields_are_null_and_extra_fields_are_dropped(frame):
    lines_df = frame(
        [("1\x1c\x1c é ",), (make_claim_line() + "\x1cextra",)], f"{LINE_COLUMN} string"
    )
    assert to_multiset(parse_lines(lines_df, TEXT_CLAIM_SCHEMA)) == to_multiset(
        [
            ("1", None, " é ", None, None, None, None),
            ("1", None, " x ", "NA", None, None, '"quoted'),
        ]
    )


def test_every_line_is_either_parsed_or_rejected(frame, far_time_zone):
    # These lines are deliberately malformed.
    invalid_timestamps = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-1-01 00:00:00",
        "2024-01-01",
        "2024-01-01T00:00:00",
    ]
    invalid_lines_by_reason = {
        "field_count": [" ", make_claim_line("x") + "\x1c"],
        "claim_id": [
            make_claim_line(text, amount="x")
            for text in ("", "-1", " 1", "1.0", "9" * 19)
        ],
        "amount": [
            make_claim_line(amount=text)
            for text in ("1.234", "1.", ".5", "+1", "1e3", "1,5", "9" * 13)
        ],
        "opened_at": [make_claim_line(opened_at=text) for text in invalid_timestamps],
    }
    expected_rejects = [
        (line, reason)
        for reason, lines in invalid_lines_by_reason.items()
        for line in lines
    ]
    valid_lines = [
        make_claim_line("007", "-999999999999.5", "2024-03-10 02:30:00"),
        make_claim_line(),
    ]
    lines_df = frame(
        [(line,) for line in valid_lines + [line for line, _ in expected_rejects]],
        f"{LINE_COLUMN} string",
    )
    assert to_multiset(
        find_rejected_lines(lines_df, TYPED_CLAIM_SCHEMA)
    ) == to_multiset(expected_rejects)
    assert to_multiset(
        parse_valid_lines(lines_df, TYPED_CLAIM_SCHEMA).select(
            "claim_id", "amount", "opened_at"
        )
    ) == to_multiset(
        [(7, Decimal("-999999999999.5"), utc("2024-03-10 02:30")), (1, None, None)]
    )
