"""Packing token sequences by minimum bin slack.

Texts are tokenised once and cut where they exceed a sequence.  Each sequence
starts with the longest piece left; a subset-sum over the lengths still
available, held as the bits of one integer, then finds the fullest combination
for the rest, which is removed before the next sequence is filled.

Pieces are dealt to groups by hash and each group is packed on its own.  A
group holds tens of thousands of pieces whatever the size of the corpus, so the
few loose sequences at its end do not count.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from taskpulse.session import shared_dir

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
GROUP_PIECES = 60_000
#: Split pattern that belongs to the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Runs of blanks from a length on that is far below what overflows tiktoken's stack.
LONG_BLANK = re.compile(r"\s{10000}")


@cache
def load_encoder(rank_file: str) -> Callable[[str], list[int]]:
    """A function that gives the token ids of a text.

    The tokenizer is the ``.json`` file beside the rank file.  tiktoken gives
    the same ids faster, but knows no added tokens and fails on very long runs
    of blanks, so texts with either are left to the tokenizer itself.
    """
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokenizer = Tokenizer.from_file(os.path.splitext(rank_file)[0] + ".json")
    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]

    def encode(text: str) -> list[int]:
        if any(token in text for token in added) or LONG_BLANK.search(text):
            return tokenizer.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode


def default_rank_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_pieces(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rank_file: str | None = None, size: int = SEQUENCE_TOKENS, with_ids: bool = True
) -> DataFrame:
    """The pieces of every text: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32`` and, unless ``with_ids`` is false, the token ``ids``.

    A text's tokens end with id 0, so an empty or NULL text is one piece of one
    token.  Longer texts are cut into pieces of ``size``; the first may be shorter.
    """
    rank_file = rank_file or default_rank_file()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = load_encoder(rank_file)
        for batch in batches:
            for at in range(0, len(batch), 256):
                out = []
                for doc_id, text in zip(batch["doc_id"][at : at + 256], batch["text"][at : at + 256]):
                    ids = np.array([*encode(text or ""), END_OF_TEXT], dtype="<u4")
                    edges = [0, *range(len(ids) % size or size, len(ids) + 1, size)] if len(ids) > size else [0, len(ids)]
                    for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                        row = (doc_id, piece, a, b - a, zlib.crc32(ids[a:b]))
                        out.append((*row, ids[a:b].astype(np.int32)) if with_ids else row)
                frame = pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids])
                yield frame.astype({"doc_id": batch["doc_id"].dtype})

    kind = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(cut, kind)


def fill(lengths: np.ndarray, size: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each length and its offset there."""
    order = np.argsort(lengths, kind="stable")
    first = np.searchsorted(lengths[order], np.arange(size + 2))
    left = np.diff(first)
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    used, longest = 0, size
    available = [int(x) for x in np.flatnonzero(left)[::-1]]
    while available:
        longest = available[0]
        chosen = [longest]
        room = size - longest
        left[longest] -= 1
        reach, steps, mask = 1, [], (1 << room + 1) - 1
        for length in available:
            if length <= room:
                for _ in range(min(int(left[length]), room // length)):
                    more = reach | reach << length & mask
                    if more == reach:
                        break
                    steps.append((length, reach))
                    reach = more
                if reach >> room:
                    break
        left[longest] += 1
        total = reach.bit_length() - 1
        for length, before in reversed(steps):
            if not before >> total & 1:
                chosen.append(length)
                total -= length
        kinds, counts = np.unique(chosen, return_counts=True)
        for _ in range(int((left[kinds] // counts).min())):  # the same lengths stay the fullest choice while they last
            offset = 0
            for length in chosen:
                left[length] -= 1
                item = order[first[length] + left[length]]
                bins[item], offsets[item] = used, offset
                offset += length
            used += 1
        available = [x for x in available if left[x]]
    return bins, offsets


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place of each piece."""
    groups = pieces.count() // GROUP_PIECES + 1

    def place(group: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = fill(group["length"].to_numpy(), size)
        return group.assign(sequence_id=group["grp"] * (1 << 32) + bins, offset=offsets).drop(columns="grp")

    fields = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes)
    dealt = pieces.withColumn("grp", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("grp").applyInPandas(place, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rank_file: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place of every piece of every text; the token ids themselves come from
    ``token_pieces`` and join on ``doc_id`` and ``piece``."""
    shared_dir(docs.sparkSession)
    return pack(token_pieces(docs, id_col, text_col, rank_file, size, with_ids=False).checkpoint(), size)
