import random
from hashlib import sha256

import pytest
import tiktoken

from millrace.llm import bpe, jobs
from millrace.llm.transducers import MergeTransducer, Utf8StreamDecoder
from tests.llm.made_up import random_text
from tests.support import to_multiset, get_physical_plan, connect_duckdb

EDGE_CASE_STRINGS = [
    "'s",
    "'LL",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    "　",
    "\0",
    "é",
    "é",
]
EDGE_CASE_STRINGS += [
    "日本語",
    "😀",
    "²",
    "٣",
    "42",
    "the",
    "ing",
    "a",
    "=",
    "-" * 9,
    "“",
    "¿",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ranks():
    return jobs.load_default_ranks()


@pytest.fixture(scope="module")
def expected_ids(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_edge_case_texts_match_tiktoken_and_round_trip(documents, ranks, expected_ids):
    rng = random.Random(0)
    docs = list(
        enumerate(
            "".join(rng.choices(EDGE_CASE_STRINGS, k=rng.randint(0, 30)))
            for _ in range(2000)
        )
    )
    docs += [
        (None, None),
        (-1, "twice"),
        (-1, "twice"),
        (-2, random_text(1, 400_000)),
        (-3, "ab" * 10_000 + " " * 999),
    ]
    decoded_df = bpe.decode(bpe.encode(documents(docs), ranks), ranks)
    assert to_multiset(decoded_df) == to_multiset(
        (doc_id, expected_ids(text or ""), text or "") for doc_id, text in docs
    )
    assert "Exchange" not in get_physical_plan(decoded_df)


def test_pretokenization_matches_tiktoken_for_every_character(
    documents, ranks, expected_ids
):
    characters = [
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    # An apostrophe starts a new pre-token only after a letter, digit or whitespace.
    docs = [
        (start, "'s ".join(characters[start : start + 512]))
        for start in range(0, len(characters), 512)
    ]
    assert to_multiset(bpe.encode(documents(docs), ranks)) == to_multiset(
        (doc_id, expected_ids(text)) for doc_id, text in docs
    )


@pytest.mark.parametrize(
    "piece", ["a" * 3000, "=" * 3000, random_text(1, 1000).replace(" ", "")]
)
def test_emits_tokens_with_bounded_lookahead_despite_cache_eviction(
    ranks, expected_ids, piece
):
    transducer = MergeTransducer(ranks, max_transitions=300)
    state = MergeTransducer.START
    emitted = []
    for byte in piece.encode():
        tokens, state = transducer.feed(state, bytes([byte]))
        emitted += tokens
        assert len(state) <= 2 * 128
    assert [*emitted, *transducer.finish(state)] == expected_ids(piece)


def test_chunked_utf8_decoding_matches_one_shot_decoding():
    rng = random.Random(0)
    fragments = [
        b"a",
        *(
            bytes([byte])
            for byte in b"\x80\x8f\x90\xa0\xbf\xc0\xc2\xe0\xed\xf0\xf4\xf5"
        ),
    ]
    for _ in range(5000):
        data = b"".join(rng.choices([*fragments, "é€😀".encode()], k=8))
        decoder, chunk_size = Utf8StreamDecoder(), rng.randint(1, 9)
        text = "".join(
            decoder.feed(data[start : start + chunk_size])
            for start in range(0, len(data), chunk_size)
        )
        assert text + decoder.finish() == data.decode(errors="replace")


def test_decoder_emits_character_on_its_last_byte():
    decoder = Utf8StreamDecoder()
    assert [decoder.feed(bytes([byte])) for byte in "a😀".encode()] == [
        "a",
        "",
        "",
        "",
        "😀",
    ]


def test_invalid_token_ids_decode_to_replacement_characters(documents, ranks):
    rows = [(1, None), (2, [ranks[b"a"], -1, None, 10**6, ranks[b"\xc3"]])]
    decoded_df = bpe.decode(documents(rows, "doc_id long, ids array<int>"), ranks)
    assert to_multiset(decoded_df.drop("ids")) == to_multiset(
        [(1, ""), (2, "a" + "�" * 4)]
    )


def test_handles_empty_input(documents, ranks):
    assert bpe.decode(bpe.encode(documents([]), ranks), ranks).isEmpty()


def test_job_digests_match_tiktoken(spark, data_dir, expected_ids):
    def compute_digests(doc_id, text):
        token_ids = expected_ids(text)
        return (
            doc_id,
            len(token_ids),
            sha256(" ".join(map(str, token_ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    docs = (
        connect_duckdb(data_dir)
        .sql("SELECT doc_id, coalesce(text, '') FROM documents")
        .fetchall()
    )
    assert to_multiset(jobs.token_round_trips(spark, data_dir)) == to_multiset(
        compute_digests(*doc) for doc in docs
    )
