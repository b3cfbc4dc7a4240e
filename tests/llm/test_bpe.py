import hashlib
import random
import unicodedata

import numpy as np
import pytest
import tiktoken

from riskloom.llm import bpe, queries
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import generate_text, table, add_conflicting_columns

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoder(ranks: dict[bytes, int]):
    return tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def assert_matches_tiktoken(spark, ranks: dict[bytes, int], texts: list) -> None:
    tokenizer = bpe.Tokenizer(spark, ranks)
    reference_encode = make_tiktoken_encoder(ranks)
    encoded_df = add_conflicting_columns(table(spark, texts)).withColumn(
        "ids", tokenizer.encode("text")
    )
    rows = (
        encoded_df.withColumn("decoded", tokenizer.decode("ids"))
        .select("text", "ids", "decoded")
        .toArrow()
        .to_pylist()
    )
    assert len(rows) == len(texts)
    for row in rows:
        assert row["ids"] == reference_encode(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()


def test_token_report_matches_tiktoken(spark, data_dir, texts):
    encode = make_tiktoken_encoder(bpe.read_ranks())
    token_ids_by_doc = {
        doc_id: np.array(encode(text), "<u4") for doc_id, text in texts.items()
    }
    assert collect_sorted_rows(queries.token_report(spark, data_dir)) == [
        (
            doc_id,
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(texts[doc_id].encode()).hexdigest(),
        )
        for doc_id, ids in token_ids_by_doc.items()
    ]


def test_edge_case_texts_match_tiktoken(spark):
    edge_cases = [
        None,
        "",
        " ",
        "  a  \n\n b\t",
        "it's I'LL we've",
        "<|endoftext|>",
        "漢字🙂é\x00\x1c\x85  ½٣",
    ]
    long_texts = [
        "a" * 5001,
        "=" * 4096,
        generate_text(1, 3000).replace(" ", ""),
        generate_text(2, 100_000),
    ]
    assert_matches_tiktoken(
        spark,
        bpe.read_ranks(),
        [*edge_cases, *long_texts, (1, "twice"), (1, "twice"), (None, "no id")],
    )


def test_assigned_unicode_characters_match_tiktoken(spark):
    # The two libraries support different Unicode versions, so they may disagree on recently added characters.
    chars = [
        char
        for char in map(chr, range(0x33500))
        if unicodedata.category(char) not in ("Cn", "Cs")
    ]
    texts = [
        "'s ".join(chars[start : start + 512]) for start in range(0, len(chars), 512)
    ]
    assert_matches_tiktoken(spark, bpe.read_ranks(), texts)


def test_handles_ties_and_ranks_out_of_merge_order(spark):
    rng = random.Random(0)
    tokens = list(
        dict.fromkeys(
            "".join(rng.choices("ab", k=rng.randint(2, 5))).encode() for _ in range(60)
        )
    )
    ranks = BYTE_RANKS | {token: 256 + index for index, token in enumerate(tokens)}
    assert_matches_tiktoken(
        spark, ranks, ["".join(rng.choices("ab", k=1 + n % 70)) for n in range(700)]
    )


def test_handles_empty_input_and_null_token_ids(spark):
    tokenizer = bpe.Tokenizer(spark, BYTE_RANKS)
    assert table(spark, []).select(tokenizer.encode("text")).collect() == []
    nulls_df = spark.sql(
        "SELECT CAST(NULL AS array<int>) AS listed, CAST(NULL AS binary) AS packed"
    )
    assert tuple(
        nulls_df.select(tokenizer.decode("listed"), tokenizer.decode("packed")).first()
    ) == (b"", b"")


def test_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Tokenizer(spark, {b"a": 0})
