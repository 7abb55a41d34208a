"""Test that shards store each token once, in keyed permutation order, for any input partitioning."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PythonException

from coursepulse.llm.corpus import read_documents
from coursepulse.llm.feistel import permute
from coursepulse.llm.queries import training_shards
from coursepulse.llm.shards import read_sequences, write_training_shards
from tests.llm.support import EDGE_CASE_ROWS, documents

ROWS = [
    *EDGE_CASE_ROWS,
    (1, "A long text. " * 2000),
    *((n, f"Text number {n}.") for n in range(2, 60)),
]
SHARD_PARAMS = {"sequence_length": 16, "sequences_per_shard": 100}


def read_stored_documents(shard_dir, index_rows, separator_id):
    """Invert the permutation and split the token stream into a multiset of documents."""
    sequences = list(read_sequences(str(shard_dir)))
    sorted_rows = sorted(index_rows, key=lambda row: row.sequence_no)
    tokens = np.concatenate(
        [sequences[row.slot][: row.n_tokens] for row in sorted_rows]
    )
    *docs, remainder = np.split(tokens, np.flatnonzero(tokens == separator_id) + 1)
    assert len(sequences) == len(index_rows) and not len(remainder)
    return Counter(tuple(doc[:-1].tolist()) for doc in docs)


def read_shard_bytes(shard_dir):
    return [path.read_bytes() for path in sorted(shard_dir.glob("shard-*.bin"))]


@pytest.fixture(scope="module")
def written(spark, ranks, tmp_path_factory):
    shard_dir = tmp_path_factory.mktemp("shards") / "with space"
    return shard_dir, write_training_shards(
        documents(spark, ROWS), ranks, str(shard_dir), **SHARD_PARAMS
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 17, 1000, 4097])
def test_permute_is_a_bijection(size):
    assert sorted(permute(np.arange(size), size, "key")) == list(range(size))


def test_permutations_are_uncorrelated_and_key_dependent():
    indices = np.arange(10_000)
    permuted_a, permuted_b = (permute(indices, len(indices), key) for key in ("a", "b"))
    for x, y in [
        (indices, permuted_a),
        (permuted_a, permuted_b),
        (permuted_a[1:], permuted_a[:-1]),
    ]:
        assert abs(np.corrcoef(x, y)[0, 1]) < 0.04
    assert np.array_equal(permute(indices[70:90], len(indices), "a"), permuted_a[70:90])
    assert len(set(permute(indices, 10**13, "a"))) == len(indices)


def test_each_distinct_row_is_stored_once(written, ranks, tiktoken_ids):
    shard_dir, index_df = written
    expected = Counter(tuple(tiktoken_ids(text or "")) for _, text in set(ROWS))
    assert read_stored_documents(shard_dir, index_df.collect(), len(ranks)) == expected


def test_index_locates_each_sequence(written):
    shard_dir, index_df = written
    shards = read_shard_bytes(shard_dir)
    rows = index_df.orderBy("sequence_no").collect()
    assert [row.slot for row in rows] == list(
        permute(np.arange(len(rows)), len(rows), "epoch-0")
    )
    assert {len(shard) for shard in shards[:-1]} == {100 * 32}
    for row in rows:
        assert (row.shard, row.byte_offset) == (row.slot // 100, row.slot % 100 * 32)
        assert zlib.crc32(shards[row.shard][row.byte_offset :][:32]) == row.crc32
        assert row.doc_starts[0] == 0 and len(row.doc_starts) == len(row.doc_ids)
    assert {doc_id for row in rows for doc_id in row.doc_ids} == {
        doc_id for doc_id, _ in ROWS
    }


def test_reading_resumes_at_any_slot(written):
    all_sequences = np.array(list(read_sequences(str(written[0]))))
    for slot in (1, 100, 257):
        assert np.array_equal(
            list(read_sequences(str(written[0]), slot)), all_sequences[slot:]
        )


def test_shard_bytes_are_independent_of_partitioning_and_duplicates(
    spark, ranks, written, tmp_path
):
    docs_df = documents(spark, ROWS[::-1], 5).union(documents(spark, ROWS[:3] * 1000))
    write_training_shards(docs_df, ranks, str(tmp_path), **SHARD_PARAMS)
    assert read_shard_bytes(tmp_path) == read_shard_bytes(written[0])


def test_input_changing_between_passes_fails_without_writing_manifest(
    spark, ranks, tmp_path
):
    nondeterministic_df = documents(spark, ROWS).selectExpr(
        "doc_id", "if(doc_id = 7, now() || '', text) text"
    )
    with pytest.raises(
        (PythonException, ValueError), match="changed between the passes"
    ):
        write_training_shards(nondeterministic_df, ranks, str(tmp_path), **SHARD_PARAMS)
    assert not (tmp_path / "manifest.json").exists()


def test_supports_token_ids_wider_than_16_bits(spark, tmp_path):
    ranks = {bytes([byte]): 70_000 + byte for byte in range(256)}
    index_df = write_training_shards(
        documents(spark, [(1, "ab")]), ranks, str(tmp_path), **SHARD_PARAMS
    )
    assert read_stored_documents(tmp_path, index_df.collect(), 70_256) == {
        (70_097, 70_098): 1
    }


def test_empty_input_writes_no_shards_and_existing_output_is_not_overwritten(
    spark, ranks, tmp_path
):
    assert (
        write_training_shards(documents(spark, []), ranks, str(tmp_path)).count() == 0
    )
    assert list(read_sequences(str(tmp_path))) == []
    with pytest.raises(FileExistsError):
        write_training_shards(documents(spark, ROWS), ranks, str(tmp_path))


def test_sample_round_trip(spark, sample_dir, ranks, tiktoken_ids, tmp_path):
    index_rows = training_shards(spark, sample_dir, str(tmp_path)).collect()
    texts = (row.text for row in read_documents(spark, sample_dir).collect())
    expected = Counter(tuple(tiktoken_ids(text)) for text in texts)
    assert read_stored_documents(tmp_path, index_rows, len(ranks)) == expected
