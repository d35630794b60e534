"""Aligns the tokens of two tokenizers and counts which tokens stand for the same text.

A text's bytes are cut wherever tokens of both tokenizers end.  Most of these
groups hold one token of each, with the same bytes: they are counted in a
vector as long as the vocabulary.  Only the pairs of the other groups are
counted by a shuffle.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sillage.llm.stored import stored
from sillage.llm.tables import corpus_table
from sillage.llm.word_arrays import column_slices
from sillage.operators.joins import join_small

_PAIR = 1 << 32
#: Texts of about this size are aligned at a time.
ALIGNED_BYTES = 1 << 19
#: How the byte-level vocabulary cuts texts before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_GAP = re.compile(r"\s{1000}")


def byte_level_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves; the others, in order, for the
    characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Both tokenizers, the bytes of their tokens, and ``same``: for each id of A the id of B with the same bytes, or -1."""

    def __init__(self, byte_level: str, pieces: str):
        self.a = Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        alphabet = byte_level_alphabet()
        n_a, n_b = self.a.get_vocab_size(), self.b.get_piece_size()
        self.a_bytes = [bytes(alphabet[c] for c in self.a.id_to_token(i)) for i in range(n_a)]
        special = self.a.get_added_tokens_decoder()
        self.quick_a = tiktoken.Encoding("byte-level", pat_str=SPLIT, special_tokens={}, mergeable_ranks={
            token: i for i, token in enumerate(self.a_bytes) if i not in special})
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(map(self.b.id_to_piece, range(n_b)))]
        ids = {token: i for i, token in reversed(list(enumerate(self.b_bytes)))}
        self.same = np.array([ids.get(token, -1) for token in self.a_bytes])
        self.a_size, self.b_size = (np.array([len(t) for t in tokens]) for tokens in (self.a_bytes, self.b_bytes))
        # each id as it is written after the sign that comes before it
        self.written = [[f"{sign}{i}" for i in range(max(n_a, n_b))] for sign in ";,|"]

    def encode_a(self, text: str) -> list[int]:
        """The quick encoder cannot cut very long gaps between words; both give the same ids."""
        if _LONG_GAP.search(text):
            return self.a.encode(text, add_special_tokens=False).ids
        return self.quick_a.encode_ordinary(text)

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of both tokenizers; none for texts that are empty or that either does not keep byte for byte."""
        a, b = ([np.zeros(0, np.int32)] * len(texts) for _ in range(2))
        for i, text in enumerate(texts):
            if text:
                x, y = self.encode_a(" " + text), self.b.encode(text)
                full = b" " + text.encode()
                if b"".join(map(self.a_bytes.__getitem__, x)) == full == b"".join(map(self.b_bytes.__getitem__, y)):
                    a[i], b[i] = np.array(x, np.int32), np.array(y, np.int32)
        return a, b

    def align(self, texts: list[str | None]) -> pa.Table:
        """Per text its counts, the digest of its groups, the A ids of plain groups and the pairs of the others."""
        of_a, of_b = self.encode(texts)
        n_a, n_b = np.array([len(x) for x in of_a]), np.array([len(x) for x in of_b])
        a, b = np.concatenate(of_a).astype(np.int64), np.concatenate(of_b).astype(np.int64)
        a_end, b_end = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        cuts = np.intersect1d(a_end, b_end, assume_unique=True)
        a_group, b_group = np.searchsorted(cuts, a_end), np.searchsorted(cuts, b_end)
        a_in, b_in = np.bincount(a_group, minlength=len(cuts)), np.bincount(b_group, minlength=len(cuts))
        text_of_a = np.repeat(np.arange(len(texts)), n_a)

        first_b = np.searchsorted(b_end, a_end - self.a_size[a], "right")
        links = np.searchsorted(b_end, a_end, "left") - first_b + 1
        a_at = np.repeat(np.arange(len(a)), links)
        b_at = np.arange(len(a_at)) - np.repeat(np.cumsum(links) - links, links) + np.repeat(first_b, links)
        plain = (a_in[a_group[a_at]] == 1) & (b_in[a_group[a_at]] == 1) & (self.same[a[a_at]] == b[b_at])
        link_text = text_of_a[a_at]

        def lists(values: np.ndarray, text: np.ndarray) -> pa.Array:
            ends = np.cumsum(np.bincount(text, minlength=len(texts)))
            return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(values))

        group_text = np.zeros(len(cuts), np.int64)
        group_text[a_group] = text_of_a
        return pa.table({
            "n_a": n_a, "n_b": n_b, "n_groups": np.bincount(group_text, minlength=len(texts)),
            "n_links": np.bincount(link_text, minlength=len(texts)),
            "groups_sha256": self._digests(a, b, a_group, b_group, a_in, b_in, n_a + n_b),
            "plain": lists(a[a_at[plain]].astype(np.int32), link_text[plain]),
            "pairs": lists(a[a_at[~plain]] * _PAIR + b[b_at[~plain]], link_text[~plain])})

    def _digests(self, a, b, a_group, b_group, a_in, b_in, sizes) -> list[str]:
        """SHA-256 of ``a1,a2|b1;a3|b2``: each group's A ids, then its B ids."""
        a_before, b_before = np.cumsum(a_in), np.cumsum(b_in) - b_in
        sign, ids = np.zeros(len(a) + len(b), np.int64), np.zeros(len(a) + len(b), np.int64)
        at_a, at_b = np.arange(len(a)) + b_before[a_group], np.arange(len(b)) + a_before[b_group]
        ids[at_a], ids[at_b] = a, b
        sign[at_a] = np.diff(a_group, prepend=-1) == 0
        sign[at_b] = np.where(np.diff(b_group, prepend=-1) == 0, 1, 2)
        written = [self.written[s][i] for s, i in zip(sign.tolist(), ids.tolist())]
        ends = np.cumsum(sizes).tolist()
        return [hashlib.sha256("".join(written[end - n : end])[1:].encode()).hexdigest() if n else ""
                for n, end in zip(sizes.tolist(), ends)]


@lru_cache(maxsize=1)
def aligner(byte_level: str, pieces: str) -> Aligner:
    """One per worker process: loading the vocabularies takes about a second."""
    return Aligner(byte_level, pieces)


def aligned(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Alignment of every row of ``docs`` (doc_id, text) between two tokenizers, given by their files.

    ``byte_level`` is a byte-level BPE that cuts texts by SPLIT, ``pieces`` a sentencepiece model; both
    must lie at these paths on every machine.  A pair of ids counts each time
    that their tokens share a byte anywhere in the corpus; ``n_best`` is the
    number of a text's links whose pair is the most frequent one of its B id.
    Null and empty texts, and those that a tokenizer does not keep byte for
    byte, have no tokens.  Repeated rows count each.  Other columns are not read.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(byte_level, pieces)
        for batch in batches:
            start = 0
            for part in column_slices(batch.column("text"), ALIGNED_BYTES):
                rows = both.align(part.to_pylist()).add_column(0, "doc_id", batch.column("doc_id").slice(start, len(part)))
                yield from rows.to_batches()
                start += len(part)

    def count_plain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same = aligner(byte_level, pieces).same
        total = np.zeros(len(same), np.int64)
        for batch in batches:
            total += np.bincount(batch.column("plain").flatten(), minlength=len(same))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen * _PAIR + same[seen]), pa.array(total[seen])], ["pair", "n"])

    texts = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        align, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
        "plain array<int>, pairs array<long>"), "aligned").withColumn("row", F.monotonically_increasing_id())
    counts = stored(texts.select("plain").mapInArrow(count_plain, "pair long, n long").union(
        texts.select(F.explode("pairs").alias("pair"), F.lit(1).cast("long"))).groupBy("pair").agg(F.sum("n").alias("n")),
        "pair-counts").withColumn("b", F.col("pair") % _PAIR)
    best = counts.groupBy("b").agg(F.max("n").alias("most"))  # at most one row per id of B
    judged = counts.join(F.broadcast(best), "b").select("pair", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))

    same = aligner(byte_level, pieces).same
    plain_pairs = docs.sparkSession.createDataFrame(
        [(int(a * _PAIR + same[a]),) for a in np.flatnonzero(same >= 0)], "pair long")
    plain_n, plain_best = np.zeros(len(same), np.int64), np.zeros(len(same), np.int64)
    for r in judged.join(F.broadcast(plain_pairs), "pair", "left_semi").collect():  # at most one row per id of A
        plain_n[r.pair // _PAIR], plain_best[r.pair // _PAIR] = r.n, r.best

    @F.arrow_udf("struct<n: long, best: long>")
    def plain_sums(ids: pa.Array) -> pa.Array:
        flat = ids.flatten().to_numpy()
        ends = np.concatenate(([0], np.cumsum(ids.value_lengths().to_numpy())))
        sums = [np.concatenate(([0], np.cumsum(v[flat])))[ends] for v in (plain_n, plain_best)]
        return pa.StructArray.from_arrays([pa.array(np.diff(s)) for s in sums], ["n", "best"])

    others = join_small(texts.select("row", F.explode("pairs").alias("pair")), judged, ["pair"]).groupBy("row").agg(
        F.sum("n").alias("n"), F.sum("best").alias("best"))
    sums = texts.withColumn("plain_sums", plain_sums("plain")).join(others, "row", "left")

    def total(column: str) -> F.Column:
        return F.col("plain_sums")[column] + F.coalesce(F.col(column), F.lit(0))

    return sums.select("doc_id", "n_a", "n_b", "n_groups", "n_links", total("best").alias("n_best"),
                       total("n").alias("count_sum"), "groups_sha256")


def document_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of all documents between the two public tokenizers in ``tokenizer_dir`` (default: TOKENIZER_DIR)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return aligned(corpus_table(spark, data_dir, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
