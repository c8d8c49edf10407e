"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

The encoding of every byte prefix ends in one certain token.  It is the token
whose predecessor, the last token of the shorter prefix before it, stays apart
from it when the two are encoded together.  With the last token of each prefix
stored, appended bytes only need their own prefixes, and after an edit only
the prefixes from there on until the stored tokens fall into step again.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.llm.chunks import ChunkEncoder, runs
from spendloom.tables import read_table

# The split pattern of the vocabulary: contractions, words, numbers, other marks, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
KEPT_PAIRS = 300_000  # pairs of tokens whose merging a task remembers
KEPT_CHUNKS = 200_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens with their ids, which are also the order of the merges."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PrefixEncoder:
    """``last`` lists below hold, for each prefix of some bytes, the last token of its encoding."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.reach: dict[bytes, int] = {}  # size of the longest token that ends in some three bytes
        for token in sorted(ranks, key=len):
            if len(token) > 2:
                self.reach[token[-3:]] = len(token)
        self.apart: dict[tuple[int, int], bool] = {}

    def stays_apart(self, left: int, right: int) -> bool:
        """Whether no merge joins two tokens when their bytes are encoded together."""
        if (known := self.apart.get((left, right))) is not None:
            return known
        border = len(self.tokens[left])
        data = self.tokens[left] + self.tokens[right]
        cuts = list(range(len(data) + 1))
        result = True
        while len(cuts) > 2:
            rank, at = min((self.ranks.get(data[a:b], len(self.ranks)), i) for i, (a, b) in enumerate(zip(cuts, cuts[2:])))
            if rank == len(self.ranks):
                break
            if cuts[at + 1] == border:
                result = False
                break
            del cuts[at + 1]
        if len(self.apart) >= KEPT_PAIRS:
            self.apart.clear()
        self.apart[left, right] = result
        return result

    def append(self, data: bytes, last: list[int]) -> list[int]:
        """Complete ``last`` for all of ``data``, of whose first ``len(last)`` bytes it tells."""
        ranks, reach, known = self.ranks.get, self.reach.get, self.apart.get
        for end in range(len(last) + 1, len(data) + 1):
            for start in range(max(0, end - reach(data[max(0, end - 3) : end], 2)), end):
                token = ranks(data[start:end])
                if token is None:
                    continue
                if start:
                    apart = known((last[start - 1], token))
                    if not (self.stays_apart(last[start - 1], token) if apart is None else apart):
                        continue
                last.append(token)
                break
        return last

    def replace(self, data: bytes, last: list[int], start: int, stop: int, new: bytes) -> tuple[bytes, list[int]]:
        """``data`` with ``new`` in place of ``start`` to ``stop``, and its last tokens.

        More equal tokens in a row than the longest token has bytes decide all
        later ones, so the old ones are taken over from there.
        """
        edited = data[:start] + new + data[stop:]
        shift, equal, fresh = len(edited) - len(data), 0, last[:start]
        while len(fresh) < len(edited):
            self.append(edited[: len(fresh) + 1], fresh)
            old = len(fresh) - 1 - shift
            equal = equal + 1 if len(fresh) > start + len(new) and last[old] == fresh[-1] else 0
            if equal > self.longest:
                fresh += last[old + 1 :]
        return edited, fresh

    def ids(self, last: list[int]) -> list[int]:
        """The encoding, from the end backwards."""
        found, at = [], len(last)
        while at:
            found.append(last[at - 1])
            at -= len(self.tokens[found[-1]])
        return found[::-1]

    def encode(self, data: bytes) -> list[int]:
        whole = self.ranks.get(data)
        return self.ids(self.append(data, [])) if whole is None else [whole]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN) -> DataFrame:
    """Encode the column ``text`` of (doc_id, text) and decode it again; other columns are ignored.

    Returns doc_id, ids (array, as little-endian unsigned 32-bit integers in
    one binary) and decoded, the text that the ids stand for.  A null text
    counts as empty; repeated rows are encoded one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, split = PrefixEncoder(shared.value), regex.compile(pattern)
        known: dict[str, list[int]] = {}

        def piece_ids(piece: str) -> list[int]:
            if (found := known.get(piece)) is None:
                found = known[piece] = encoder.encode(piece.encode())
            return found

        def chunk_ids(chunks: list[str]) -> list[list[int]]:
            known.clear()
            return [[i for piece in split.findall(c) for i in piece_ids(piece)] for c in chunks]

        by_chunk = ChunkEncoder(chunk_ids, keep=KEPT_CHUNKS)
        for batch in batches:
            for start, texts in runs(batch["text"]):
                ids, sizes = by_chunk(texts)
                own = np.split(ids.astype("<u4"), np.cumsum(sizes)[:-1])
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[start : start + len(texts)].array,
                    "ids": [x.tobytes() for x in own],
                    "decoded": [encoder.decode(x.tolist()).decode() for x in own],
                })

    return docs.select("doc_id", "text").mapInPandas(encode, "doc_id long, ids binary, decoded string")


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's number of tokens, with digests of its ids and of the text decoded from them."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    encoded = encode_texts(read_table(spark, tables_dir, "documents"), ranks)
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
