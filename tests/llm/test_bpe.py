import random
import struct

import pytest
import tiktoken
from pyspark.sql import functions as F

from tallyward.llm import queries
from tallyward.llm.bpe import MAX_SQL_WORD_LENGTH, BytePairTokenizer
from tests.llm.support import make_corpus, make_edge_case_rows, sha256, read_stored_rows
from tests.support import assert_same_rows, get_query_plan, collect_rows

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def tokenizer():
    return BytePairTokenizer.multilingual()


def make_tiktoken_encoder(tokenizer):
    return tiktoken.Encoding(
        "own",
        pat_str=tokenizer.pattern,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    ).encode_ordinary


def assert_encodes_like_tiktoken(spark, tokenizer, rows, **options):
    encoded = tokenizer.encode(make_corpus(spark, rows, clashing=True), **options)
    encode = make_tiktoken_encoder(tokenizer)
    assert_same_rows(
        encoded.withColumn("decoded", tokenizer.decode(F.col("ids"))).collect(),
        [(doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in rows],
    )


def test_edge_cases_match_tiktoken_and_round_trip(spark, tokenizer):
    rng = random.Random(0)
    characters = (
        "ab e's'LL \n\n\t\r\x0b\x1c\x1f\x85\xa0\u2003\u200b\ufeff12²Ⅷ٣é́日本😀!?-\x00"
    )
    texts = [
        *("".join(rng.choices(characters, k=200)) for _ in range(100)),
        "<|endoftext|> isn't special   \n  here  ",
        "a" * MAX_SQL_WORD_LENGTH,
        "a" * 30_001,
        "".join(rng.choices("etaoinshr", k=20_000)),
    ]
    rows = make_edge_case_rows() + list(enumerate(texts, 100))
    assert_encodes_like_tiktoken(spark, tokenizer, rows, block_bytes=2000)


def test_merges_by_rank_then_left_to_right_with_random_vocabulary(spark):
    # With random ranks, a merge can enable a higher-priority one and some tokens are unreachable.
    rng = random.Random(1)
    tokens = sorted({bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(50)})
    rng.shuffle(tokens)
    ranks = SINGLE_BYTES | {token: 70_000 + rank for rank, token in enumerate(tokens)}
    words = [token.decode() for token in tokens]
    words += ["".join(rng.choices("ab", k=length)) for length in range(1, 400, 2)]
    assert_encodes_like_tiktoken(
        spark, BytePairTokenizer(ranks), list(enumerate(words))
    )


def test_decode_skips_unknown_and_null_ids(spark):
    ids = spark.createDataFrame(
        [([104, 999, None, -1, 105],), (None,)], "ids array<int>"
    )
    decoded = ids.select(BytePairTokenizer(SINGLE_BYTES).decode(F.col("ids")))
    assert collect_rows(decoded) == [(b"hi",), (b"",)]


def test_rejects_vocabulary_missing_single_byte_tokens():
    with pytest.raises(ValueError, match="every single byte"):
        BytePairTokenizer({b"a": 0})


def test_encode_handles_empty_input_and_does_not_shuffle(spark):
    encoded = BytePairTokenizer(SINGLE_BYTES).encode(make_corpus(spark, []))
    assert encoded.collect() == [] and "Exchange" not in get_query_plan(encoded)


def test_rank_map_is_not_printed_in_plan_or_copied_per_row(spark, tokenizer):
    plan = get_query_plan(tokenizer.encode(make_corpus(spark, [(1, "Unmergeable")])))
    assert len(plan) < 50_000 and "AS ranks" not in plan


def test_tokenize_documents_matches_tiktoken(spark, small_clinic, tokenizer):
    encode = make_tiktoken_encoder(tokenizer)
    expected = [
        (doc_id, len(ids), sha256(struct.pack(f"<{len(ids)}I", *ids)), sha256(text))
        for doc_id, text in read_stored_rows(
            small_clinic, "documents", "doc_id", "text"
        )
        for ids in [encode(text)]
    ]
    assert_same_rows(
        queries.tokenize_documents(spark, small_clinic).collect(), expected
    )
