"""Tests that packed sequences contain exactly the token IDs produced by the tokenizers library."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from aislecast.llm.packing import (
    split_into_powers_of_two,
    pack_documents,
    write_buckets,
)
from aislecast.llm.queries import read_corpus_table, packed_pieces
from aislecast.llm.token_ids import Encoder, read_vocabulary
from tests.llm.corpus import column, make_documents, random_text

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x85",
    "\x1c",
    " ",
    "'s",
    "'",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join)


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_str(read_vocabulary())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_vocabulary())


@settings(max_examples=400, deadline=None)
@given(st.lists(TEXTS, min_size=1))
def test_per_word_encoding_matches_reference_tokenizer(encoder, plain_ids, texts):
    assert [ids.tolist() for ids in encoder.encode(texts)] == list(
        map(plain_ids, texts)
    )


def test_latin_characters_match_reference_tokenizer_across_contexts(encoder, plain_ids):
    texts = [f"a{c}a 1{c}1 .{c}. {c}{c} {c}" for c in map(chr, range(0x260))]
    assert [ids.tolist() for ids in encoder.encode(texts)] == list(
        map(plain_ids, texts)
    )


def test_custom_vocabulary_and_special_tokens():
    vocabulary = read_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    expected = (
        Tokenizer.from_str(vocabulary)
        .encode("Some  Text", add_special_tokens=False)
        .ids
    )
    assert Encoder(vocabulary).encode(["Some  Text"])[0].tolist() == expected
    assert 50256 not in Encoder(read_vocabulary(), True).encode(["a <|endoftext|>"])[0]


def test_chunk_lengths_follow_binary_decomposition():
    assert split_into_powers_of_two(2 * 1024 + 512 + 4 + 1, 1024) == [
        1024,
        1024,
        512,
        4,
        1,
    ]
    assert split_into_powers_of_two(8, 8) == [8]


def test_round_trip_through_bucket_files(spark, plain_ids, tmp_path):
    texts = [None, "", random_text(1, 50_000), *[random_text(n, n) for n in range(40)]]
    write_buckets(
        pack_documents(make_documents(spark, texts), max_length=64),
        str(tmp_path / "packed"),
    )
    chunks = spark.read.parquet(str(tmp_path / "packed")).orderBy("start").collect()

    ids_by_doc = defaultdict(list)
    positions_by_shard = defaultdict(list)
    for chunk in chunks:
        assert (
            chunk.start == len(ids_by_doc[chunk.doc_id])
            and len(chunk.ids) == 4 * chunk.length
        )
        ids_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
        positions_by_shard[chunk.length, chunk.shard].append(chunk.position)
    assert ids_by_doc == {n: [*plain_ids(text), 0] for n, text in enumerate(texts)}
    assert {chunk.length for chunk in chunks} == {1, 2, 4, 8, 16, 32, 64}
    assert len({chunk.sequence_id for chunk in chunks}) == len(chunks)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_duplicate_rows_get_distinct_sequences_regardless_of_partitioning(spark):
    docs = make_documents(spark, [(1, "a b"), (1, "a b"), (None, "a b")])
    single_part, multi_part = (
        sorted(map(str, pack_documents(docs.repartition(n)).collect())) for n in (1, 3)
    )
    assert single_part == multi_part and len(set(single_part)) == 6


def test_shards_are_evenly_distributed_across_partitions(spark):
    chunks = pack_documents(
        make_documents(spark, [random_text(1, 5000)]), max_length=8, n_shards=16
    )
    tasks = chunks.select(
        spark_partition_id().alias("task"), "shard", "position"
    ).toPandas()
    assert tasks.groupby("task")["shard"].nunique().tolist() == [4, 4, 4, 4]


def test_sample_corpus_matches_reference_tokenizer(spark, sample_dir, plain_ids):
    texts = column(read_corpus_table(spark, sample_dir, "documents"), "text")
    ids_by_doc = [np.array([*plain_ids(text), 0], "<u4") for text in texts]
    chunks = packed_pieces(spark, sample_dir).collect()
    assert sum(chunk.length for chunk in chunks) == sum(map(len, ids_by_doc))
    for chunk in chunks:
        token_ids = ids_by_doc[chunk.doc_id]
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start : chunk.start + chunk.length]
        )
        assert (chunk.doc_tokens, chunk.offset) == (len(token_ids), 0)
