"""Remove boilerplate lines shared by many documents, such as menus, notices and signatures.

A line's key is the line trimmed of ASCII whitespace, with ASCII letters lowercased. The 128-bit hashes of the keys
are counted once and stored in shards, each a minimal perfect hash with arrays of fingerprints and counts.
Documents then probe those arrays; individual lines are never shuffled or joined on as text.
"""

import math
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    md5,
    pmod,
    sequence,
    unhex,
    xxhash64,
)

from tapeline.llm.batches import (
    as_bytes,
    lengths_to_offsets,
    fields,
    map_chunks,
    apply_arrow_udf,
    sanitize_utf8,
)
from tapeline.llm.columns import nested_literal, unique_column_name, with_struct_fields
from tapeline.llm.perfect_hash import CountTable
from tapeline.scratch import MAX_BROADCAST_BYTES, materialize

MIN_DOCUMENTS = 10
KEYS_PER_SHARD = 2**18
PROBES_PER_TASK = 2**20

_RESULT = "text string, n_lines long, n_dropped long"


@dataclass(frozen=True)
class LineIndex:
    """Document frequency of each line. Each row of `shards` has a `shard` number and a serialized count `table`."""

    shards: DataFrame
    shard_count: int
    size_bytes: int


def index_lines(
    docs: DataFrame, min_documents: int = 1, keys_per_shard: int = KEYS_PER_SHARD
) -> LineIndex:
    """Index the document frequency of each non-empty line key found in the `text` of at least `min_documents` rows."""
    key_counts = materialize(
        map_chunks(
            docs.select(sanitize_utf8("text")), _distinct_keys, "high long, low long"
        )
        .groupBy("high", "low")
        .count()
        .filter(col("count") >= min_documents)
    )
    shard_count = max(1, math.ceil(key_counts.count() / keys_per_shard))

    def build_shard(group_key: tuple, keys: pa.Table) -> pa.Table:
        counts = keys["count"].to_numpy()
        table = CountTable.build(_key_matrix(keys), counts).serialize()
        return pa.table(
            {
                "shard": [group_key[0]],
                "table": [table],
                "bytes": [len(table)],
                "lines": [counts.sum()],
            }
        )

    shards = materialize(
        key_counts.withColumn("shard", pmod("high", lit(shard_count)))
        .groupBy("shard")
        .applyInArrow(build_shard, "shard long, table binary, bytes long, lines long")
    )
    return LineIndex(shards, shard_count, shards.agg(F.sum("bytes")).first()[0] or 0)


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    index: LineIndex | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove from each `text` all lines whose key occurs in at least `min_documents` rows.

    Remaining lines are rejoined unchanged with newlines, and `n_lines` and `n_dropped` are added. Blank lines are
    always kept. Null or empty text counts as one empty line and is returned empty, as is text whose lines are all
    dropped. A line counts at most once per row, and duplicate rows count as separate documents.

    By default, `index` is built from `docs`, omitting keys below the threshold. An index of at most
    `max_broadcast_bytes` is broadcast, which avoids a shuffle. A larger index stays sharded, and the line hashes
    are shuffled to the shards. Both strategies give the same result.
    """
    index = index or index_lines(docs, min_documents)
    if index.size_bytes <= max_broadcast_bytes:
        return _drop_lines_broadcast(docs, index, min_documents)
    return _drop_lines_sharded(docs, index, min_documents)


def _drop_lines_broadcast(
    docs: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    tables = {
        shard: bytes(table)
        for shard, table in index.shards.select("shard", "table").collect()
    }
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(tables)
    shard_count = index.shard_count

    def clean_texts(texts: pa.Array) -> pa.StructArray:
        lines = [text.split(b"\n") for text in as_bytes(texts)]
        keys = _hash_keys([_key(line) for doc_lines in lines for line in doc_lines])
        shard_ids = keys.view(np.int64)[:, 0] % shard_count
        counts = np.zeros(len(keys), np.int64)
        for shard, table in broadcast_tables.value.items():
            counts[shard_ids == shard] = CountTable.deserialize(table).look_up(
                keys[shard_ids == shard]
            )
        return _remove_lines(lines, counts >= min_documents)

    return with_struct_fields(
        docs, apply_arrow_udf(clean_texts, _RESULT, sanitize_utf8("text"))
    )


def _drop_lines_sharded(
    docs: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    # Identical texts drop the same lines, so deduplicate their probes by text digest.
    digest = unhex(md5(sanitize_utf8("text")))
    digest_col = unique_column_name(docs, "asker")
    common_lines_col = unique_column_name(docs, "answer")
    probes = materialize(
        map_chunks(
            docs.select(sanitize_utf8("text"), digest),
            _build_probes,
            "asker binary, line long, high long, low long",
        )
        .distinct()
        .withColumn("shard", pmod("high", lit(index.shard_count)))
    )

    # Salt the probes and replicate each shard by its estimated load, so very common lines do not cause task skew.
    avg_probes = probes.count() / index.shard_count
    lines_by_shard = dict(index.shards.select("shard", "lines").collect())
    shard_loads = [
        avg_probes + lines_by_shard.get(shard, 0) for shard in range(index.shard_count)
    ]
    replica_count = nested_literal(
        [1 + int(load // PROBES_PER_TASK) for load in shard_loads], "array<long>"
    )[col("shard").cast("int")]
    probes = probes.withColumn("copy", pmod(xxhash64("asker", "line"), replica_count))
    shards = index.shards.withColumn(
        "copy", explode(sequence(lit(0).cast("long"), replica_count - 1))
    )

    def find_common_lines(shard_probes: pa.Table, shard: pa.Table) -> pa.Table:
        counts = np.zeros(len(shard_probes), np.int64)
        for table in shard["table"]:
            counts = CountTable.deserialize(table.as_py()).look_up(
                _key_matrix(shard_probes)
            )
        return shard_probes.select(["asker", "line"]).filter(counts >= min_documents)

    common_lines = materialize(
        probes.groupBy("shard", "copy")
        .cogroup(shards.groupBy("shard", "copy"))
        .applyInArrow(find_common_lines, "asker binary, line long")
        .groupBy(col("asker").alias(digest_col))
        .agg(collect_list("line").alias(common_lines_col))
    )

    def clean_texts(texts: pa.Array, line_numbers: pa.ListArray) -> pa.StructArray:
        lines = [text.split(b"\n") for text in as_bytes(texts)]
        offsets = lengths_to_offsets([len(doc_lines) for doc_lines in lines])
        is_common = np.zeros(offsets[-1], bool)
        base_offsets = np.repeat(
            offsets[:-1], line_numbers.value_lengths().fill_null(0).to_numpy()
        )
        is_common[base_offsets + line_numbers.flatten().to_numpy()] = True
        return _remove_lines(lines, is_common)

    joined = docs.join(common_lines.hint("merge"), digest == col(digest_col), "left")
    return with_struct_fields(
        joined,
        apply_arrow_udf(
            clean_texts, _RESULT, sanitize_utf8("text"), col(common_lines_col)
        ),
    ).drop(digest_col, common_lines_col)


def _key(line: bytes) -> bytes:
    return line.strip().lower()


def _hash_keys(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), "<u8").reshape(
        -1, 2
    )


def _key_matrix(rows: pa.Table) -> np.ndarray:
    return np.column_stack([rows["high"].to_numpy(), rows["low"].to_numpy()]).view(
        np.uint64
    )


def _distinct_keys(texts: pa.Array) -> pa.StructArray:
    keys = [
        key
        for text in as_bytes(texts)
        for key in dict.fromkeys(map(_key, text.split(b"\n")))
        if key
    ]
    high, low = _hash_keys(keys).view(np.int64).T
    return fields(high=high, low=low)


def _build_probes(texts: pa.Array, digests: pa.Array) -> pa.StructArray:
    lines = [text.split(b"\n") for text in as_bytes(texts)]
    keys = [_key(line) for doc_lines in lines for line in doc_lines]
    line_counts = [len(doc_lines) for doc_lines in lines]
    doc_indices, (high, low) = (
        np.repeat(np.arange(len(lines)), line_counts),
        _hash_keys(keys).view(np.int64).T,
    )
    probes = fields(
        asker=digests.take(doc_indices),
        line=np.arange(len(keys)) - lengths_to_offsets(line_counts)[doc_indices],
        high=high,
        low=low,
    )
    return probes.filter(list(map(bool, keys)))


def _remove_lines(lines: list[list[bytes]], is_common: np.ndarray) -> pa.StructArray:
    offsets = lengths_to_offsets([len(doc_lines) for doc_lines in lines])
    keep_mask = (~is_common).tolist()
    cleaned_texts = [
        b"\n".join(compress(doc_lines, keep_mask[start : start + len(doc_lines)]))
        for doc_lines, start in zip(lines, offsets.tolist())
    ]
    return fields(
        text=pa.array(cleaned_texts, pa.string()),
        n_lines=np.diff(offsets),
        n_dropped=np.diff(lengths_to_offsets(is_common)[offsets]),
    )
