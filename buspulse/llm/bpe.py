"""Byte-level BPE over a corpus: encoding by prefix dynamic programming, decoding, and editing encoded texts."""

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, greatest, lit, sha2, size
from pyspark.sql.types import ArrayType, BinaryType

from buspulse.llm.batches import CHUNK_BYTES, map_texts, split_batch
from buspulse.llm.corpus import pack_inputs, read_documents, unpack_inputs
from buspulse.llm.lockstep import VectorizedBpeTable
from buspulse.llm.vocabulary import Vocabulary
from buspulse.operators.rows import alias_columns
from buspulse.schemas import INT, struct_of
from buspulse.sources.folders import Location

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenization pattern. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Positions that are pre-token boundaries regardless of the surrounding text.
_SAFE_BOUNDARY_PATTERN = r"(?<=\S)(?=\s)|\A|\Z"
_ROUND_TRIP_SCHEMA = struct_of(
    token_ids=ArrayType(INT), packed_ids=BinaryType(), decoded=BinaryType()
)


@dataclass(frozen=True)
class Tokenizer:
    """Converts between text and token id columns without a shuffle. Duplicate rows get identical results.

    Texts are processed in linear time without truncation, and special tokens are treated as ordinary text.
    Empty input yields empty output. Only the documented columns are read, and output columns overwrite
    input columns of the same name.
    """

    vocabulary: Vocabulary

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "Tokenizer":
        """Load a rank file from any file system. Defaults to the multilingual one in the local ``TOKENIZER_DIR``."""
        path = (
            path
            or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_RANKS}"
        )
        return cls(Vocabulary.parse(Location(spark, path).read_text()))

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode ``text`` into a ``token_ids`` column. Null and empty texts produce no tokens."""
        get_encoder = self._per_worker(docs.sparkSession)
        token_ids = map_texts(lambda texts: get_encoder().encode(texts), ArrayType(INT))
        return docs.withColumn("token_ids", token_ids)

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into ``decoded`` bytes; null if the array is null or contains a null or unknown id."""
        tokens = pa.array(self.vocabulary.tokens, pa.binary())

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for id_lists in split_batch(
                    batch, pc.list_value_length(batch), CHUNK_BYTES
                ):
                    yield _decode_tokens(id_lists, tokens)

        return encoded_df.withColumn(
            "decoded", arrow_udf(decode_batches, BinaryType())("token_ids")
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode in a single Python worker. Also add ``packed_ids``, the ids as little-endian uint32."""
        get_encoder = self._per_worker(docs.sparkSession)
        tokens = pa.array(self.vocabulary.tokens, pa.binary())

        def round_trip_batch(texts: list[str]) -> list[tuple]:
            encoded = get_encoder().encode(texts)
            decoded = _decode_tokens(
                pa.array(encoded, pa.list_(pa.int32())), tokens
            ).to_pylist()
            return [
                (ids, ids.astype("<u4").tobytes(), text)
                for ids, text in zip(encoded, decoded)
            ]

        packed_df = pack_inputs(
            docs, coded=map_texts(round_trip_batch, _ROUND_TRIP_SCHEMA)
        )
        return unpack_inputs(
            packed_df, **{name: col("coded")[name] for name in _ROUND_TRIP_SCHEMA.names}
        )

    def edit(
        self, encoded_df: DataFrame, start: Column, end: Column, replacement: Column
    ) -> DataFrame:
        """Update ``token_ids`` as if the code points in ``[start, end)`` of the text had been replaced.

        Only the affected words are re-encoded. Offsets are clamped to the text, and a null ``start`` appends.
        A null ``end`` inserts, a null ``replacement`` deletes, and null ids are treated as an empty text.
        """
        get_encoder = self._per_worker(encoded_df.sparkSession)

        def edit_batch(
            ids: pa.Array, starts: pa.Array, ends: pa.Array, replacements: pa.Array
        ) -> pa.Array:
            edits = zip(
                ids, starts.to_pylist(), ends.to_pylist(), replacements.to_pylist()
            )
            edited = [
                get_encoder().edit(row_ids.as_py() or [], *edit_args)
                for row_ids, *edit_args in edits
            ]
            return pa.array(edited, pa.list_(pa.int32()))

        start = greatest(coalesce(start, lit(2**31 - 1)), lit(0))
        edit_args = start, greatest(start, end), coalesce(replacement, lit(""))
        return encoded_df.withColumn(
            "token_ids", arrow_udf(edit_batch, ArrayType(INT))("token_ids", *edit_args)
        )

    def _per_worker(self, spark: SparkSession) -> Callable[[], "_Encoder"]:
        """Return a getter for the Python worker's encoder, cached in the broadcast value for reuse across tasks."""
        broadcast = spark.sparkContext.broadcast(
            {"tokens": self.vocabulary.tokens, "halves": self.vocabulary.halves}
        )

        def get_encoder() -> _Encoder:
            if "encoder" not in broadcast.value:
                broadcast.value["encoder"] = _Encoder(Vocabulary(**broadcast.value))
            return broadcast.value["encoder"]

        return get_encoder


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    round_trip_df = Tokenizer.load(spark).round_trip(
        read_documents(spark, tables_dir).select("doc_id", "text")
    )
    digests = alias_columns(
        ids_sha256=sha2("packed_ids", 256), decoded_sha256=sha2("decoded", 256)
    )
    return round_trip_df.select(
        "doc_id", size("token_ids").cast("bigint").alias("n_tokens"), *digests
    )


class _Encoder:
    """Encodes texts within a task. Pre-tokens are deduplicated within each call and not cached across calls."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.table = VectorizedBpeTable(vocabulary)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        pretokenized = [_pretokenize(text) for text in texts]
        dict_encoded = pa.concat_arrays(pretokenized).dictionary_encode()
        ids = self.table.encode(dict_encoded.dictionary).take(dict_encoded.indices)
        text_ends = ids.offsets.to_numpy()[
            np.cumsum([len(pretokens) for pretokens in pretokenized])
        ]
        return np.split(ids.values.to_numpy(), text_ends[:-1])

    def edit(self, ids: list[int], start: int, end: int, replacement: str) -> list[int]:
        tokens = [self.vocabulary.tokens[token_id] for token_id in ids]
        text = b"".join(tokens).decode()
        start = min(start, len(text))
        end = min(end, len(text))
        prev_boundary = regex.search(
            f"(?r)(?:{_SAFE_BOUNDARY_PATTERN})(?=.)", text, regex.DOTALL, endpos=start
        )
        left = prev_boundary.start() if prev_boundary else 0
        right = regex.search(_SAFE_BOUNDARY_PATTERN, text, pos=end + 1).start()
        token_ends = np.cumsum([len(token) for token in tokens])
        first, last = np.searchsorted(
            token_ends,
            [len(text[:offset].encode()) for offset in (left, right)],
            "right",
        )
        return (
            ids[:first]
            + self.encode([text[left:start] + replacement + text[end:right]])[
                0
            ].tolist()
            + ids[last:]
        )


def _pretokenize(text: str) -> pa.LargeStringArray:
    """Split a text into pre-tokens, holding only one chunk's pre-tokens as Python strings at a time."""
    chunks, start = [], 0
    while start < len(text) or not chunks:
        end = regex.search(
            _SAFE_BOUNDARY_PATTERN, text, pos=start + CHUNK_BYTES
        ).start()
        chunks.append(
            pa.array(
                regex.findall(SPLIT_PATTERN, text[start:end], concurrent=False),
                pa.large_string(),
            )
        )
        start = end
    return pa.concat_arrays(chunks)


def _decode_tokens(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    ids = id_lists.flatten()
    token_bytes = tokens.take(
        pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens))), ids, None
        )
    )
    offsets = np.append(
        0, np.cumsum(pc.list_value_length(id_lists).fill_null(0))
    ).astype(np.int32)
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, token_bytes, mask=id_lists.is_null()), b""
    )
