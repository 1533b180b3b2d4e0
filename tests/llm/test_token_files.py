import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from statlas.llm import queries
from statlas.llm.elias_fano import EliasFano, encode
from statlas.llm.token_files import TokenFile, read_token_files, write_token_files
from statlas.sources.tables import read_table
from tests.comparison import assert_rows
from tests.llm.corpus import LONG_TEXT, tokenizer_file


def expected_token_layout(rows: list[tuple], end_id: int) -> list[tuple]:
    """Return the expected (doc ID, start offset, token count, token IDs) for each row, in input order."""
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    start = 0
    result = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        result.append((doc_id, start, len(ids), ids))
        start += len(ids)
    return result


@pytest.mark.parametrize(
    "values",
    [
        [],
        [7],
        [5] * 600,
        range(512),
        [-(2**63), -1, 0, 2**63 - 1],
        [*range(300), *range(10**12, 10**12 + 300)],
        np.random.default_rng(0).integers(0, 3000, 1000).cumsum(),
    ],
)
def test_elias_fano_range_reads_round_trip(values):
    values, sequence = list(values), EliasFano(encode(list(values)))
    assert len(sequence) == len(values)
    for start in range(len(values) + 1):
        for stop in {start, min(start + 2, len(values)), len(values)}:
            assert sequence.values(start, stop).tolist() == values[start:stop]


def test_elias_fano_encoded_size_is_near_optimal():
    values = np.random.default_rng(0).integers(1, 2000, 50_000).cumsum()
    assert 8 * len(encode(values)) / len(values) < 2.2 + math.log2(
        values[-1] / len(values)
    )


def test_elias_fano_rejects_descending_values_and_out_of_range_reads():
    with pytest.raises(ValueError, match="descend"):
        encode([2, 1])
    with pytest.raises(IndexError):
        EliasFano(encode([1, 2])).values(1, 3)


def test_query_matches_reference_tokenizer(spark, small_dir, many_partitions):
    rows = sorted(
        read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (*metadata, zlib.crc32(np.array(ids, "<u4")))
        for *metadata, ids in expected_token_layout(rows, 0)
    ]
    assert_rows(queries.token_file_contents(spark, small_dir), expected)


def test_handles_edge_case_rows_and_token_ids_above_uint16(
    spark, odd_docs, odd_rows, tmp_path
):
    output_dir = str(tmp_path / "with space")
    write_token_files(odd_docs, output_dir, end_id=70_000, special_tokens=True)
    assert_rows(
        read_token_files(spark, output_dir),
        expected_token_layout([odd_rows[-1], *odd_rows[:-1]], 70_000),
    )


def test_files_roll_over_at_token_limit_and_are_independently_readable(
    spark, docs, tmp_path
):
    texts = [LONG_TEXT, "one", "two words"]
    manifest = sorted(
        write_token_files(
            docs(*texts), str(tmp_path), end_id=0, file_tokens=1000
        ).collect()
    )
    expected = expected_token_layout(list(enumerate(texts)), 0)
    assert [(entry.documents, entry.first_token) for entry in manifest] == [
        (1, 0),
        (2, expected[1][1]),
    ]

    last_file = tmp_path / manifest[-1].file
    assert (
        np.memmap(last_file, "<u2", "r", shape=manifest[-1].tokens).tolist()
        == expected[1][3] + expected[2][3]
    )
    with pa.memory_map(str(last_file)) as source:
        assert TokenFile(source)[1].tolist() == expected[2][3]

    # Simulate an orphan file left by a failed write attempt.
    (tmp_path / "tokens-00000000-000000-lost.bin").write_bytes(b"partial")
    assert_rows(read_token_files(spark, str(tmp_path)), expected)
    with pytest.raises(FileExistsError):
        write_token_files(docs("again"), str(tmp_path), end_id=0)


def test_empty_input_returns_empty_manifest(spark, docs, tmp_path):
    assert write_token_files(docs(), str(tmp_path), end_id=0).count() == 0
    assert read_token_files(spark, str(tmp_path)).count() == 0
