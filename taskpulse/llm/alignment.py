"""Alignment of two tokenizers' tokens over a corpus.

A single space between two other characters is a sure anchor: both tokenizers
start a token there and encode what follows as if nothing stood before it.
Anchors cut a document into windows, mostly words, whose tokens and alignment
depend on their own text alone, so they are worked out once and looked up
afterwards.  The new windows of a text are encoded together.

Inside a window, tokens are linked where their bytes overlap, and places where
both tokenizers end a token cut it into groups.  Over the whole corpus, each
linked pair of ids is counted by the documents that hold it.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import tiktoken
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from taskpulse.llm.packing import LONG_BLANK, PATTERN
from taskpulse.session import shared_dir

#: Spaces at which a text is cut.
ANCHOR = re.compile(r"(?<=\S) (?=\S)")
#: Windows remembered by a worker, and the most ids that such a window has.
MEMO_WINDOWS = 400_000
MEMO_IDS = 24
#: Counted pairs that are broadcast at a time, at 13 bytes each.
TABLE_PAIRS = 4_000_000
#: A linked pair is stored as one number, the first id times this plus the second.
PAIR_BASE = 1 << 16


class ByteTokens:
    """A byte-level vocabulary: a rank file and the tokenizer file beside it."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.fast = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.whole = Tokenizer.from_file(os.path.splitext(rank_file)[0] + ".json")
        self.whole.encode_special_tokens = True
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token

    def encode(self, text: str) -> list[int]:
        """Ids of the text after a space; very long blank runs are left to the
        tokenizer itself, since they overflow the faster encoder."""
        if LONG_BLANK.search(text):
            return self.whole.encode(" " + text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(" " + text)


class PieceTokens:
    """A vocabulary of pieces, in which U+2581 stands for a space."""

    def __init__(self, model_file: str):
        self.model = SentencePieceProcessor(model_file=model_file)
        self.tokens = [
            bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.model.id_to_piece, range(self.model.get_piece_size())))
        ]
        # Words are encoded apart from each other if no piece spans two of them and pieces are merged by
        # rank; the scores are whole numbers then.  Others are chosen by a sum over the whole text.
        ranked = all(self.model.get_score(i).is_integer() for i in range(len(self.tokens)))
        self.by_word = ranked and not any(b" " in token.lstrip(b" ") for token in self.tokens)

    def encode(self, text: str) -> list[int]:
        """Ids of the text; the model puts a space before it by itself."""
        return self.model.encode(text, num_threads=1)


class Aligned(NamedTuple):
    """Number of A and B tokens of a window or a text, its ``groups``, and its
    linked id pairs, packed."""

    n_a: int
    n_b: int
    groups: str
    pairs: bytes


NO_TOKENS = Aligned(0, 0, "", b"")


class Aligner:
    """Aligns the tokens of a ``ByteTokens`` (A) and a ``PieceTokens`` (B)."""

    def __init__(self, a: ByteTokens, b: PieceTokens):
        self.a, self.b = a, b
        self.lengths = [list(map(len, v.tokens)) for v in (a, b)]
        self.sizes = [np.array(lengths, np.int64) for lengths in self.lengths]
        self.names = [str(i) for i in range(PAIR_BASE)]
        self.memo: dict[str, Aligned] = {}

    def align(self, text: str | None) -> Aligned:
        """The alignment of a whole text.  A text that either tokenizer changes
        has no tokens."""
        if not text:
            return NO_TOKENS
        windows = ANCHOR.split(text) if self.b.by_word else [text]
        known = list(map(self.memo.get, windows))  # most words were met before
        if None in known:
            new = list(dict.fromkeys(w for w, k in zip(windows, known) if k is None))
            found = self._encoded(new)
            if found is None:
                return NO_TOKENS
            found = dict(zip(new, found))
            known = [k or found[w] for k, w in zip(known, windows)]
            if len(self.memo) >= MEMO_WINDOWS:
                self.memo.clear()
            self.memo.update((w, k) for w, k in found.items() if k.n_a + k.n_b <= MEMO_IDS)
        n_a, n_b, groups, pairs = zip(*known)
        return Aligned(sum(n_a), sum(n_b), ";".join(groups), b"".join(pairs))

    def _encoded(self, windows: list[str]) -> list[Aligned] | None:
        """The alignment of each window, or None if a tokenizer changes one."""
        text = " ".join(windows)
        ids = [v.encode(text) for v in (self.a, self.b)]
        # Byte-level tokens always give the text back, so only the pieces are compared.
        if b"".join(map(self.b.tokens.__getitem__, ids[1])) != b" " + text.encode("utf-8", "replace"):
            return None
        ends = np.cumsum([len(w.encode("utf-8", "replace")) + 1 for w in windows])
        cuts = [[0, *(np.searchsorted(np.cumsum(size[i]), ends) + 1).tolist()] for i, size in zip(ids, self.sizes)]
        spans = [[i[start:end] for start, end in zip(cut, cut[1:])] for i, cut in zip(ids, cuts)]
        return list(map(self._aligned, *spans))

    def _aligned(self, a: list[int], b: list[int]) -> Aligned:
        """Walk over both sides' tokens, which cover the same bytes."""
        size_a, size_b = self.lengths
        name = self.names
        groups, pairs, i, j = [], [], 0, 0
        x, y = a[0], b[0]
        end_a, end_b, group_a, group_b = size_a[x], size_b[y], name[x], name[y]
        while True:
            pairs.append(x * PAIR_BASE + y)
            if end_a < end_b:
                i += 1
                x = a[i]
                end_a += size_a[x]
                group_a += "," + name[x]
            elif end_b < end_a:
                j += 1
                y = b[j]
                end_b += size_b[y]
                group_b += "," + name[y]
            else:
                groups.append(group_a + "|" + group_b)
                i += 1
                j += 1
                if i == len(a):
                    break
                x, y = a[i], b[j]
                end_a, end_b, group_a, group_b = end_a + size_a[x], end_b + size_b[y], name[x], name[y]
        return Aligned(len(a), len(b), ";".join(groups), array("I", pairs).tobytes())


@cache
def load_aligner(rank_file: str, model_file: str) -> Aligner:
    return Aligner(ByteTokens(rank_file), PieceTokens(model_file))


def default_files() -> tuple[str, str]:
    """The two vocabularies in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model")


def aligned_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", files: tuple[str, str] | None = None, with_groups: bool = True
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``,
    ``n_links``, ``groups_sha256``, ``links`` (the linked pairs, packed and
    sorted) and, if ``with_groups``, the ``groups`` themselves as text."""
    files = files or default_files()

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = load_aligner(*files)
        for batch in batches:
            for at in range(0, len(batch), 256):
                out = []
                for doc_id, text in zip(batch["doc_id"][at : at + 256], batch["text"][at : at + 256]):
                    n_a, n_b, groups, pairs = aligner.align(text)
                    links = np.sort(np.frombuffer(pairs, "<u4"))
                    digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
                    row = (doc_id, n_a, n_b, groups.count("|"), len(links), digest, links.tobytes())
                    out.append((*row, groups) if with_groups else row)
                frame = pd.DataFrame(out, columns=[c.split()[0] for c in kind])
                yield frame.astype({"doc_id": batch["doc_id"].dtype})

    kind = ["doc_id long", "n_a long", "n_b long", "n_groups long", "n_links long", "groups_sha256 string", "links binary"]
    kind += ["groups string"] * with_groups
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    return rows.mapInPandas(align, ", ".join(kind))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair`` and ``n``: in how many rows of ``aligned`` each pair is linked."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held = [np.unique(np.frombuffer(links, "<u4")) for links in batch["links"]]
            pair, n = np.unique(np.concatenate([*held, np.zeros(0, "<u4")]), return_counts=True)
            yield pd.DataFrame({"pair": pair.astype(np.int64), "n": n})

    return aligned.select("links").mapInPandas(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def look_up(table: Broadcast) -> Callable[..., Column]:
    """Sums over the links that ``table`` (sorted pairs, their counts, and
    whether these are the highest of their A id) holds."""

    @F.pandas_udf("n_best long, count_sum long")
    def sums(links: pd.Series) -> pd.DataFrame:
        pair, n, best = table.value
        out = np.zeros((len(links), 2), np.int64)
        for i, packed in enumerate(links if len(pair) else ()):
            held = np.frombuffer(packed, "<u4")
            at = np.minimum(np.searchsorted(pair, held), len(pair) - 1)
            at = at[pair[at] == held]
            out[i] = best[at].sum(), n[at].sum()
        return pd.DataFrame(out, columns=["n_best", "count_sum"])

    return sums


def align_tokenizers(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", files: tuple[str, str] | None = None, table_pairs: int = TABLE_PAIRS
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``,
    ``n_links``, ``n_best``, ``count_sum`` and ``groups_sha256``.

    ``count_sum`` adds up, over all links of the row, how many rows hold the
    linked pair; ``n_best`` counts the links for which no other pair of the same
    A id is held more often.  NULL and empty texts, and texts that a tokenizer
    does not give back byte for byte, have zeros and an empty digest.  Repeated
    rows each count.

    The counted pairs are looked up in a broadcast table.  If there are more
    than ``table_pairs``, they are dealt to several tables by their A id, and
    the rows pass over one table after the other.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    aligned = aligned_texts(docs, id_col, text_col, files, with_groups=False).checkpoint()
    counts = pair_counts(aligned).checkpoint()
    tables = counts.count() // table_pairs + 1
    a_id = F.floor(F.col("pair") / PAIR_BASE)

    rows = aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for number in range(tables):
        part = counts.filter(F.pmod(F.xxhash64(a_id), F.lit(tables)) == number).toArrow().to_pandas().sort_values("pair")
        pair, n = part["pair"].to_numpy(np.uint32), part["n"].to_numpy(np.int64)
        highest = part.groupby(part["pair"] // PAIR_BASE)["n"].transform("max").to_numpy(np.int64)
        table = spark.sparkContext.broadcast((pair, n, n == highest))
        rows = rows.withColumn("found", look_up(table)("links")).withColumns(
            {"n_best": F.col("n_best") + F.col("found.n_best"), "count_sum": F.col("count_sum") + F.col("found.count_sum")}
        ).drop("found")
        if number + 1 < tables:  # so that one table is held at a time
            rows = rows.checkpoint()
    return rows.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
