import base64
import hashlib
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer, pre_tokenizers

from statlas.llm import bpe, queries
from statlas.sources.tables import read_table
from tests.comparison import assert_rows
from tests.llm.corpus import tokenizer_file

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def build_reference_tokenizer(special_tokens: bool = False) -> Tokenizer:
    tokenizer = Tokenizer.from_file(tokenizer_file(bpe.DEFAULT_VOCABULARY))
    tokenizer.encode_special_tokens = not special_tokens
    return tokenizer


def test_query_matches_tiktoken(spark, small_dir):
    lines = Path(tokenizer_file("byte_bpe_50k.tiktoken")).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = []
    for row in read_table(spark, small_dir, "documents").collect():
        ids = encoding.encode_ordinary(row.text)
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), row.text)
        )
        expected.append((row.doc_id, len(ids), *digests, len(row.text)))
    assert_rows(queries.bpe_round_trip(spark, small_dir), expected)


@pytest.mark.parametrize("special_tokens", [False, True])
def test_piecewise_encoding_matches_full_text_encoding(special_tokens, monkeypatch):
    monkeypatch.setattr(bpe, "CACHE_BYTES", 10_000)
    rng = random.Random(0)
    fragments = [
        *"aZ9.'!_é漢🙂\n\t\r\x1c\x85\xa0 　«",
        " ",
        " ",
        " ",
        "'s",
        "'ll",
        "re",
        "the",
        "<|endoftext|>",
    ]
    reference = build_reference_tokenizer(special_tokens)
    encoder = bpe.Encoder(build_reference_tokenizer().to_str(), special_tokens)
    for _ in range(4):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(2000)
        ]
        ids, offsets = encoder(pa.array(texts))
        actual = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
        assert actual == [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_encoder_handles_mixed_cache_hits_and_misses():
    reference = build_reference_tokenizer()
    encoder = bpe.Encoder(build_reference_tokenizer().to_str())
    for text in [
        "",
        "red green blue",
        "red green blue",
        "",
        "blue teal red ochre green",
        "漢字 teal",
        "mauve",
    ]:
        assert (
            encoder(pa.array([text]))[0].tolist()
            == reference.encode(text, add_special_tokens=False).ids
        )


def test_edge_case_rows_match_reference_tokenizer_and_round_trip(odd_docs, odd_rows):
    rows = bpe.decode(bpe.encode(odd_docs)).toArrow().to_pylist()
    reference = build_reference_tokenizer()
    assert len(rows) == len(odd_rows)
    for row in rows:
        expected = reference.encode(row["text"] or "", add_special_tokens=False)
        assert row["token_ids"] == expected.ids
        assert list(zip(row["token_starts"], row["token_ends"])) == expected.offsets
        assert (row["decoded_text"], row["_result"]) == (row["text"] or "", "extra")


def test_decode_replaces_partial_characters_and_unknown_ids(table):
    first, *rest = build_reference_tokenizer().encode("漢").ids
    id_lists = [[first, *rest], [first], None, [64, None, -1, 10**6], [50256]]
    decoded = (
        bpe.decode(table("number int, token_ids array<int>", *enumerate(id_lists)))
        .orderBy("number")
        .collect()
    )
    assert [row.decoded_text for row in decoded] == [
        "漢",
        "�",
        "",
        "a���",
        "<|endoftext|>",
    ]
    assert rest and "漢".encode().startswith(decoded[1].decoded_bytes)


def test_invalid_utf8_bytes_are_replaced(spark):
    # Synthetic input containing an invalid UTF-8 byte.
    corrupt_df = spark.sql("SELECT cast(x'61FF62' AS string) AS text")
    assert bpe.decode(bpe.encode(corrupt_df)).select("decoded_text").first()[0] == "a�b"


def test_byte_characters_match_byte_level_alphabet():
    assert sorted(bpe.byte_characters()) == sorted(pre_tokenizers.ByteLevel.alphabet())


def test_empty_input_returns_no_rows(docs):
    assert bpe.decode(bpe.encode(docs())).count() == 0


def test_rejects_lossy_tokenizer(docs):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(docs("text"), tokenizer_file("word_bpe_49k.json"))


def test_loads_tokenizer_from_uri(docs):
    uri = Path(tokenizer_file(bpe.DEFAULT_VOCABULARY)).resolve().as_uri()
    assert (
        bpe.encode(docs("déjà vu"), uri).first().token_ids
        == build_reference_tokenizer().encode("déjà vu").ids
    )
