"""Token ids in compact files: blocks coded by a range asymmetric numeral system.

All blocks share one frequency table, taken from all ids.  A block is coded by
itself, in many interleaved lanes that advance together; it keeps its lanes'
states at checkpoints, from which decoding can start, and a checksum.

File format: a Parquet folder ``blocks`` with a row for each block (part,
number, first: ids of the part before the block, doc_ids, sizes, n, words,
states, checkpoints, crc32) and a folder ``frequencies`` (id, frequency).
Parts and numbers follow the documents' order.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendloom.llm.chunks import ChunkEncoder, runs
from spendloom.llm.written import written
from spendloom.session import new_run_dir
from spendloom.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
KEPT_CHUNKS = 150_000  # a worker keeps the ids of so many chunks
BITS = 22  # frequencies add up to 2 ** BITS
LANES = 2048
CHECKPOINT_STEPS = 256
BLOCK_IDS = 1 << 20
LOW = 1 << 31  # states stay from LOW up to LOW * 2 ** 32


def scaled(counts: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Frequencies in proportion to ``counts`` that add up to ``2 ** bits``, at least 1 for each id that occurs."""
    found = np.where(counts > 0, np.maximum(1, counts * 2.0**bits // max(1, counts.sum())), 0).astype(np.int64)
    excess = int(found.sum()) - (1 << bits)
    for i in np.argsort(-found):  # nearly all is taken from or given to the most frequent id
        if excess == 0 or found[i] == 0:
            break
        change = min(excess, int(found[i]) // 2)
        found[i] -= change
        excess -= change
    return found


@dataclass
class Coder:
    """Codes and decodes blocks of ids by one frequency table."""

    frequencies: np.ndarray
    bits: int = BITS

    def __post_init__(self):
        self.f = self.frequencies.astype(np.uint64)
        self.start = np.cumsum(self.f) - self.f
        self.symbol = np.repeat(np.arange(len(self.f), dtype=np.int32), self.frequencies)

    def encode(self, ids: np.ndarray) -> dict:
        """Lane ``i`` holds the ids at ``i``, ``i + LANES`` and so on; steps are coded last to first."""
        bits, half = np.uint64(self.bits), np.uint64(32)
        state = np.full(LANES, LOW, np.uint64)
        words, checkpoints = [], []
        steps = -(-len(ids) // LANES)
        for step in range(steps - 1, -1, -1):
            own = ids[step * LANES : (step + 1) * LANES]
            f, x = self.f[own], state[: len(own)]
            full = x >= f << np.uint64(63 - self.bits)
            words.append(x[full].astype("<u4"))
            x = np.where(full, x >> half, x)
            whole = x // f
            state[: len(own)] = (whole << bits) + (x - whole * f) + self.start[own]
            if step and step % CHECKPOINT_STEPS == 0:
                checkpoints.append((step, len(words), state.astype("<u8").tobytes()))
        words.reverse()
        before = np.cumsum([0, *map(len, words)])
        return {
            "n": len(ids), "words": b"".join(w.tobytes() for w in words), "states": state.astype("<u8").tobytes(),
            "checkpoints": [{"step": s, "word": int(before[steps - done]), "states": x} for s, done, x in reversed(checkpoints)],
            "crc32": zlib.crc32(ids.astype("<u4").tobytes()),
        }

    def decode(self, block: dict, checkpoint: int | None = None) -> np.ndarray:
        """All ids of a block, or those from a checkpoint on."""
        begin = {"step": 0, "word": 0, "states": block["states"]} if checkpoint is None else block["checkpoints"][checkpoint]
        bits, low, half = np.uint64(self.bits), np.uint64(LOW), np.uint64(32)
        state = np.frombuffer(begin["states"], "<u8").astype(np.uint64)
        words, at = np.frombuffer(block["words"], "<u4"), begin["word"]
        out = np.empty(block["n"] - begin["step"] * LANES, np.int32)
        for done in range(0, len(out), LANES):
            x = state[: len(out) - done]
            slot = x & np.uint64((1 << self.bits) - 1)
            own = self.symbol[slot.astype(np.int64)]
            out[done : done + LANES] = own
            x = self.f[own] * (x >> bits) + slot - self.start[own]
            empty = np.flatnonzero(x < low)
            x[empty] = x[empty] << half | words[at : at + len(empty)]
            at += len(empty)
            state[: len(x)] = x
        if checkpoint is None and zlib.crc32(out.astype("<u4").tobytes()) != block["crc32"]:
            raise ValueError("the block's ids don't fit its checksum")
        return out


BLOCK = "part int, number int, first long, doc_ids array<long>, sizes array<long>"
CODED = f"{BLOCK}, n long, words binary, states binary, checkpoints array<struct<step:int,word:long,states:binary>>, crc32 long"


def tokenized(docs: DataFrame, tokenizer_file: str, dtype: str, end_id: int) -> DataFrame:
    """(doc_id, ids) of every text, encoded where it is read.  ids: little-endian, unsigned, of type ``dtype``."""
    with open(tokenizer_file, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(model.value)
        tokenizer.encode_special_tokens = True  # their names in a text are text
        by_chunk = ChunkEncoder(lambda new: [x.ids for x in tokenizer.encode_batch_fast(new, add_special_tokens=False)], keep=KEPT_CHUNKS)
        for batch in batches:
            for start, texts in runs(batch["text"]):
                ids, n = by_chunk(texts)
                ends = np.cumsum(n)
                own = np.split(np.insert(ids, ends, end_id).astype(dtype), (ends + np.arange(1, len(n) + 1))[:-1])
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[start : start + len(texts)].to_numpy(), "ids": [x.tobytes() for x in own]})

    return docs.select("doc_id", "text").mapInPandas(encode, "doc_id long, ids binary")


def width(tokenizer: str, end_id: int) -> str:
    """The smallest of two integer types that holds every id of a tokenizer (its file's text)."""
    from tokenizers import Tokenizer

    return "<u2" if max(Tokenizer.from_str(tokenizer).get_vocab_size(), end_id) < 1 << 16 else "<u4"


def packed(tokens: DataFrame, dtype: str) -> DataFrame:
    """Blocks of whole documents' ids (``ids`` of ``dtype``), in ascending order of doc_id."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, number, first, total = TaskContext.get().partitionId(), 0, 0, 0
        held, doc_ids, sizes = [], [], []
        block = lambda: pd.DataFrame({"part": part, "number": number, "first": first, "doc_ids": [doc_ids], "sizes": [sizes], "ids": [b"".join(held)]})
        size = np.dtype(dtype).itemsize
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None), batch["ids"]):
                held.append(ids)
                doc_ids.append(doc_id)
                sizes.append(len(ids) // size)
                total += sizes[-1]
                if total >= BLOCK_IDS:
                    yield block()
                    number, first, total = number + 1, first + total, 0
                    held, doc_ids, sizes = [], [], []
        if held:
            yield block()

    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInPandas(pack, f"{BLOCK}, ids binary")


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = END_ID) -> None:
    """Encode (doc_id, text), append ``end_id`` to every document and write the ids to a new ``folder``.

    Null texts count as empty, rows with a null id come first, and repeated
    rows are all written.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        dtype = width(f.read(), end_id)
    blocks = written(packed(written(tokenized(docs, tokenizer_file, dtype, end_id), "token-ids"), dtype), "token-blocks")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for data in batch["ids"]:
                own = np.bincount(np.frombuffer(data, dtype), minlength=len(total))
                own[: len(total)] += total
                total = own
        yield pd.DataFrame({"id": np.flatnonzero(total), "n": total[total > 0]})

    counts = blocks.select("ids").mapInPandas(count, "id int, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()  # a row for each id
    every = np.zeros(1 + counts["id"].max() if len(counts) else 1, np.int64)
    every[counts["id"]] = counts["n"]
    frequencies = scaled(every)
    spark.createDataFrame(pd.DataFrame({"id": range(len(every)), "frequency": frequencies})).coalesce(1).write.parquet(os.path.join(folder, "frequencies"))
    shared = spark.sparkContext.broadcast(frequencies)

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = Coder(shared.value)
        for batch in batches:
            for i, data in enumerate(batch["ids"]):
                coded = coder.encode(np.frombuffer(data, dtype).astype(np.int64))
                yield batch.iloc[i : i + 1].drop(columns="ids").assign(**{k: [v] for k, v in coded.items()})

    blocks.mapInPandas(code, CODED).write.parquet(os.path.join(folder, "blocks"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, ids) of every document; ``start`` counts the ids of all documents before it."""
    blocks = spark.read.schema(CODED).parquet(os.path.join(folder, "blocks"))
    table = spark.read.parquet(os.path.join(folder, "frequencies")).orderBy("id").toPandas()
    shared = spark.sparkContext.broadcast(table["frequency"].to_numpy(np.int64))
    before = F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = blocks.groupBy("part").agg(F.sum("n").alias("ids")).select("part", F.coalesce(before, F.lit(0)).alias("before"))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = Coder(shared.value)
        for batch in batches:
            for block in batch.to_dict("records"):
                ends = np.cumsum(block["sizes"])
                ids = np.split(coder.decode(block).astype("<u4"), ends[:-1])
                start = block["before"] + block["first"] + ends - block["sizes"]
                yield pd.DataFrame({"doc_id": block["doc_ids"], "start": start, "ids": [x.tobytes() for x in ids]})

    return blocks.join(F.broadcast(parts), "part").mapInPandas(decode, "doc_id long, start long, ids binary")  # a row for each task of the writer


def stored_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents' ids to files, read these back and give each document's place, size and checksum."""
    folder = new_run_dir(spark, "token-files")
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    write_token_files(read_table(spark, tables_dir, "documents"), tokenizer_file, folder)
    return read_token_files(spark, folder).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
