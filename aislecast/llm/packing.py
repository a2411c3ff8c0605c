"""Pack documents into sequences whose lengths are powers of two (Pouransari et al., 2024).

Each document is split according to the binary decomposition of its token count, longest chunk
first. Each chunk is a separate sequence, so sequences need no padding and never cross document
boundaries. Sequences are bucketed by length so a trainer can sample batches with a fixed token
count.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bit_count, col, lit, pmod, row_number, xxhash64

from aislecast.llm.rows import text_or_empty
from aislecast.llm.tasks import map_partitions
from aislecast.llm.token_ids import Encoder, read_vocabulary
from aislecast.session import get_shuffle_partitions

_ENCODE_BATCH_BYTES = 4 * 2**20
_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def pack_documents(
    docs: DataFrame,
    vocabulary: str | None = None,
    max_length: int = 1024,
    eos_token_id: int = 0,
    n_shards: int | None = None,
    specials_as_text: bool = False,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence.

    ``eos_token_id`` is appended to each document, and every token appears in exactly one sequence.
    ``vocabulary`` is the path to a tokenizer file, which only needs to exist on the driver. Empty
    or null text produces just ``eos_token_id``. Duplicate rows are packed once per occurrence, a
    null ``doc_id`` stays null, and all other input columns are dropped.

    The output columns are ``doc_id``, ``start`` (the token offset in the document), ``length``,
    ``doc_tokens``, ``ids`` (little-endian uint32 token ids), ``shard``, ``position`` and
    ``sequence_id``. Each bucket is distributed across ``n_shards`` shards, by default four per
    shuffle partition. ``position`` is the zero-based index within a bucket's shard, in a
    deterministic pseudorandom order. ``sequence_id`` is unique but not consecutive.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    spark = docs.sparkSession
    n_shards = n_shards or 4 * get_shuffle_partitions(spark)
    broadcast_vocab = spark.sparkContext.broadcast(read_vocabulary(vocabulary))
    eos_bytes = np.array([eos_token_id], "<u4").tobytes()

    def tokenize_and_chunk(documents: Iterator[tuple]) -> Iterator[tuple]:
        encoder = None
        for doc_ids, texts in _batch_documents(documents):
            encoder = encoder or Encoder(broadcast_vocab.value, specials_as_text)
            for doc_id, token_ids in zip(doc_ids, encoder.encode(texts)):
                token_bytes = token_ids.astype("<u4").tobytes() + eos_bytes
                start = 0
                for length in split_into_powers_of_two(len(token_ids) + 1, max_length):
                    chunk = token_bytes[4 * start : 4 * (start + length)]
                    yield doc_id, start, length, len(token_ids) + 1, chunk
                    start += length

    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    chunks = map_partitions(texts, tokenize_and_chunk, _CHUNK_SCHEMA)
    chunks = chunks.withColumn("draw", xxhash64(*chunks.columns))
    chunks = chunks.withColumn("shard", pmod("draw", lit(n_shards)).cast("int"))
    # Assign shards to partitions round-robin. Hash partitioning would heavily skew task sizes.
    chunks = chunks.repartitionById(
        min(n_shards, get_shuffle_partitions(spark)), "shard"
    )
    shard_window = Window.partitionBy("length", "shard").orderBy("draw")
    chunks = chunks.withColumn(
        "position", row_number().over(shard_window).cast("long") - 1
    )
    id_in_shard = col("position") * max_length.bit_length() + bit_count(
        col("length") - 1
    )
    return chunks.withColumn("sequence_id", id_in_shard * n_shards + col("shard")).drop(
        "draw"
    )


def write_buckets(sequences: DataFrame, output_dir: str) -> None:
    """Write packed sequences to a new directory as Parquet, partitioned by length."""
    sequences.write.partitionBy("length").parquet(output_dir)


def split_into_powers_of_two(n_tokens: int, max_length: int) -> list[int]:
    """Return the fewest powers of two, each at most ``max_length``, that sum to ``n_tokens``."""
    n_full, remainder = divmod(n_tokens, max_length)
    bit_positions = reversed(range(remainder.bit_length()))
    return [max_length] * n_full + [
        1 << bit for bit in bit_positions if remainder >> bit & 1
    ]


def _batch_documents(documents: Iterator[tuple]) -> Iterator[tuple[list, list[str]]]:
    doc_ids, texts, batch_bytes = [], [], 0
    for doc_id, text in documents:
        doc_ids.append(doc_id)
        texts.append(text.decode(errors="replace"))
        batch_bytes += len(text) + 64
        if batch_bytes >= _ENCODE_BATCH_BYTES:
            yield doc_ids, texts
            doc_ids, texts, batch_bytes = [], [], 0
    if texts:
        yield doc_ids, texts
