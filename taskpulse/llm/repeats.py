"""Finding long repeated passages with super-k-mers.

A text is a sequence of units (words or bytes).  The windows of a fixed number
of units are keyed by their minimiser, the smallest hash of a few consecutive
units inside the window, so equal windows always have equal keys.  Consecutive
windows with one key travel together as a single packed string.

1. Keys are counted over all texts.  A key that occurs once cannot belong to a
   repeated window, so only strings with a repeated key are made, tested
   against a Bloom filter of at most ``FILTER_WORDS`` words.  A fuller filter
   lets more strings through and changes no result.
2. Equal strings are counted and reduced to one per batch before they are
   shuffled, so a text with very many copies sends few.
3. The strings of a bucket of keys meet in one task, which finds the windows
   that occur in more than one place.  A string that shares its key with no
   other and holds its minimiser once needs no search.  Keys that hold many
   strings are split by a second minimiser, so a frequent phrase does not fill
   one bucket.  A passage that many texts share between words of their own keeps
   its strings on one key even so; these are cut into single windows, which are
   counted by content before they are shuffled.
4. The covered runs return to the texts by a hash of the whole text.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskpulse.llm.joins import join_salted
from taskpulse.session import shared_dir

FILTER_WORDS = 1 << 20
#: Units whose windows are keyed at once, few enough for the processor's cache.
SLICE_UNITS = 1 << 16
#: Rows and bytes of strings that a task holds before it passes them on.
HELD_ROWS, HELD_BYTES = 50_000, 16_000_000
#: Bytes of strings in a bucket on average.
BUCKET_BYTES = 200_000
#: Strings of one key that are searched in one task; more are cut into windows.
KEY_STRINGS = 2_000
RUNS = "array<struct<a:int,b:int>>"


@dataclass(frozen=True)
class Units:
    """``codes``: a text's units as integers, equal for equal units, and a
    function that packs a range of them.  ``window`` units make a window,
    ``gram`` (a power of two) the part that is hashed for the minimiser.
    ``repeated``: given the distinct strings of a bucket, for each a mask of
    the window starts that occur elsewhere in the bucket."""

    codes: Callable[[bytes], tuple[np.ndarray, Callable[[int, int], bytes]]]
    window: int
    gram: int
    repeated: Callable[[list[bytes]], list[np.ndarray]]


def _mixed(values: np.ndarray, seed: int) -> np.ndarray:
    values = (values ^ np.uint64(seed)) * np.uint64(0xFF51AFD7ED558CCD)
    return (values ^ values >> np.uint64(32)) * np.uint64(0xC4CEB9FE1A85EC53)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values, by doubling the span."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def _keyed(units: Units, codes: np.ndarray, hot: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The key of every window of ``codes``, plain and with the hot keys split,
    and whether the window starts with its minimiser."""
    grams, step = codes.astype(np.uint64), 1
    while step < units.gram:
        grams = grams[:-step] * np.uint64(pow(0x9E3779B97F4A7C15, step + 1, 1 << 64)) + grams[step:]
        step *= 2
    width = units.window - units.gram + 1
    hashes = _mixed(grams, 1)
    plain = _sliding_min(hashes, width)
    leading = hashes[: len(plain)] == plain
    edges = np.flatnonzero(np.concatenate(([True], plain[1:] != plain[:-1])))
    if not len(hot) or not (frequent := np.isin(plain[edges], hot)).any():
        return plain, plain, leading
    frequent = np.repeat(frequent, np.diff(np.append(edges, len(plain))))
    second = _sliding_min(_mixed(grams, 2), width)
    return plain, np.where(frequent, _mixed(plain, 3) ^ second, plain), leading


def _strings(units: Units, texts: pd.Series, hot: np.ndarray) -> Iterator[tuple[list, list[np.ndarray]]]:
    """For slices of all texts: the slice's (row, first unit, pack) pieces and,
    for each run of windows with one key, its piece, first and last window,
    plain key, key, and whether it holds its minimiser more than once; only
    then can equal windows lie inside one run."""

    def keyed(pieces: list, parts: list[np.ndarray]):
        codes = np.concatenate(parts)
        lengths = np.array([len(p) for p in parts])
        firsts = np.cumsum(lengths) - lengths
        plain, keys, leading = _keyed(units, codes, hot)
        new = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        # Windows that reach into the next piece form runs of their own, which are left out.
        new[firsts] = new[firsts + lengths - units.window + 1] = True
        edges = np.flatnonzero(new)
        first, last = edges[:-1], edges[1:] - 1
        twice = np.zeros(len(first), bool)
        twice[np.searchsorted(first, np.flatnonzero(leading & ~new[1:]), "right") - 1] = True
        piece = np.searchsorted(firsts, first, "right") - 1
        inside = first + units.window <= (firsts + lengths)[piece]
        first, last, piece, twice = first[inside], last[inside], piece[inside], twice[inside]
        return pieces, [piece, first - firsts[piece], last - firsts[piece], plain[first], keys[first], twice]

    pieces, parts, held = [], [], 0
    for row, text in enumerate(texts):
        codes, pack = units.codes((text or "").encode("utf-8", "surrogatepass"))
        for start in range(0, len(codes) - units.window + 1, SLICE_UNITS):
            part = codes[start : start + SLICE_UNITS + units.window - 1]
            pieces.append((row, start, pack))
            parts.append(part)
            held += len(part)
            if held >= SLICE_UNITS:
                yield keyed(pieces, parts)
                pieces, parts, held = [], [], 0
    if parts:
        yield keyed(pieces, parts)


def _bits(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word of the filter and the bits that a key sets there."""
    one = np.uint64(1)
    mask = one << (keys >> np.uint64(46) & np.uint64(63)) | one << (keys >> np.uint64(52) & np.uint64(63)) | one << (keys >> np.uint64(58))
    return (keys % np.uint64(FILTER_WORDS)).astype(np.int64), mask


def _repeated_keys(texts: DataFrame, units: Units) -> tuple[np.ndarray, np.ndarray]:
    """The filter of repeated keys, and the keys to split."""

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, (*_, found, twice) in _strings(units, batch["text"], np.zeros(0, np.uint64)):
                yield pd.DataFrame({"key": np.concatenate((found, found[twice])).view(np.int64)})

    def set_bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            word, mask = _bits(batch["key"].to_numpy().view(np.uint64))
            yield pd.DataFrame({"word": word, "mask": mask.view(np.int64)})

    counted = texts.mapInPandas(keys, "key long").groupBy("key").count().filter("count > 1").checkpoint()
    bits = counted.select("key").mapInPandas(set_bits, "word long, mask long").groupBy("word").agg(F.expr("bit_or(mask)").alias("mask"))
    found = bits.toArrow().to_pandas()
    seen = np.zeros(FILTER_WORDS, np.uint64)
    seen[found["word"].to_numpy(np.int64)] = found["mask"].to_numpy(np.int64).view(np.uint64)
    # At most 4,000 keys can each hold over a 4,000th of all strings.
    total = counted.agg(F.sum("count")).first()[0] or 0
    hot = [r["key"] for r in counted.filter(F.col("count") > max(total // 4000, 50)).select("key").collect()]
    return seen, np.array(hot, np.int64).view(np.uint64)


def _joined(runs: np.ndarray) -> list[dict]:
    """A text's runs in order, with those that touch made one."""
    a, b = np.array(sorted((r["a"], r["b"]) for r in runs)).T
    reached = np.maximum.accumulate(b)
    first = np.flatnonzero(np.concatenate(([True], a[1:] > reached[:-1])))
    ends = reached[np.append(first[1:], len(a)) - 1]
    return [{"a": x, "b": y} for x, y in zip(a[first].tolist(), ends.tolist())]


def _runs_by_window(strings: DataFrame, units: Units) -> DataFrame:
    """``string_id`` and the ``runs`` of its repeated windows, found by counting
    every window of ``strings`` by its content."""

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for string_id, n, string in zip(batch["string_id"], batch["n"], batch["string"]):
                codes, pack = units.codes(string)
                for first in range(0, len(codes) - units.window + 1, HELD_ROWS):
                    starts = range(first, min(first + HELD_ROWS, len(codes) - units.window + 1))
                    found = [hashlib.md5(pack(a, a + units.window)).digest() for a in starts]
                    yield pd.DataFrame({"string_id": [string_id] * len(found), "a": starts, "content": found, "n": n})

    cut = strings.select("string_id", "n", "string").mapInPandas(windows, "string_id binary, a int, content binary, n int")
    often = cut.groupBy("content").agg(F.sum("n").alias("n")).filter("n > 1").select("content")
    repeated = join_salted(cut.select("string_id", "a", "content"), often, "content", salts=8)
    run = F.struct("a", (F.col("a") + units.window).alias("b"))
    return repeated.groupBy("string_id").agg(F.collect_set(run).alias("runs"))


def repeated_runs(docs: DataFrame, units: Units, text_col: str = "text") -> DataFrame:
    """``text_id`` (the MD5 of a whole text) and ``runs``, the ranges of units
    that repeated windows cover, for every text that has any."""
    spark = docs.sparkSession
    texts = docs.select(F.col(text_col).alias("text"))
    seen, hot = _repeated_keys(texts, units)
    shared = spark.sparkContext.broadcast((seen, hot))

    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, hot = shared.value
        columns = ["text_id", "start", "string_id", "key", "n", "size", "twice", "string"]
        out, known, held = [], {}, 0
        for batch in batches:
            ids = batch["text_id"]
            for pieces, (piece, first, last, plain, keys, twice) in _strings(units, batch["text"], hot):
                word, mask = _bits(plain)
                for k in np.flatnonzero(seen[word] & mask == mask).tolist():
                    row, start, pack = pieces[piece[k]]
                    a, b = start + int(first[k]), start + int(last[k]) + units.window
                    string = pack(a, b)
                    string_id = hashlib.md5(string).digest()
                    if string_id in known:
                        out[known[string_id]][4] += 1
                        out.append([ids[row], a, string_id, 0, 0, 0, False, None])
                    else:
                        known[string_id] = len(out)
                        out.append([ids[row], a, string_id, int(keys[k].view(np.int64)), 1, b - a, bool(twice[k]), string])
                        held += len(string)
                if len(out) >= HELD_ROWS or held >= HELD_BYTES:
                    yield pd.DataFrame(out, columns=columns)
                    out, known, held = [], {}, 0
        if out:
            yield pd.DataFrame(out, columns=columns)

    path = f"{shared_dir(spark)}/taskpulse/strings-{uuid.uuid4().hex}"
    keyed = texts.withColumn("text_id", F.unhex(F.md5(F.coalesce("text", F.lit("")))))
    schema = "text_id binary, start int, string_id binary, key long, n int, size int, twice boolean, string binary"
    keyed.mapInPandas(strings, schema).write.option("compression", "zstd").parquet(path)
    strings_at = spark.read.parquet(path)
    packed = strings_at.filter("string is not null").drop("text_id", "start")
    # At most 100,000 keys can each hold over a 100,000th of all strings.
    per_key = packed.groupBy("key").agg(F.count("*").alias("held"))
    most = max(KEY_STRINGS, packed.count() // 100_000)
    full = F.broadcast(per_key.filter(F.col("held") > most).select("key").checkpoint())
    crowded, packed = packed.join(full, "key", "left_semi"), packed.join(full, "key", "left_anti")
    buckets = int((packed.agg(F.sum(F.length("string"))).first()[0] or 0) // BUCKET_BYTES) + 1

    def covered(bucket: pd.DataFrame) -> pd.DataFrame:
        copies = bucket.groupby("string_id")["n"].sum()
        bucket = bucket.drop_duplicates("string_id")
        n = copies.loc[bucket["string_id"]].to_numpy()
        out = [(i, [{"a": 0, "b": size}]) for i, size in zip(bucket["string_id"][n > 1], bucket["size"][n > 1])]
        searched = bucket["key"].duplicated(keep=False) | bucket["twice"]
        if (searched & (n == 1)).any():
            masks = units.repeated(bucket["string"][searched].tolist())
            for string_id, copied, mask in zip(bucket["string_id"][searched], n[searched] > 1, masks):
                edges = np.flatnonzero(np.diff(np.concatenate(([0], mask.view(np.int8), [0]))))
                if len(edges) and not copied:
                    out.append((string_id, [{"a": int(a), "b": int(b) + units.window - 1} for a, b in edges.reshape(-1, 2)]))
        return pd.DataFrame(out, columns=["string_id", "runs"])

    bucket = F.pmod(F.xxhash64("key"), F.lit(buckets))
    runs = packed.groupBy(bucket.alias("bucket")).applyInPandas(covered, f"string_id binary, runs {RUNS}")
    runs = runs.unionByName(_runs_by_window(crowded, units))
    found = join_salted(strings_at.select("text_id", "start", "string_id"), runs, "string_id", salts=3)
    found = found.select("text_id", "start", F.inline("runs"))
    placed = found.select("text_id", (F.col("start") + F.col("a")).alias("a"), (F.col("start") + F.col("b")).alias("b")).distinct()

    @F.pandas_udf(RUNS)
    def joined(runs: pd.Series) -> pd.Series:
        return runs.map(_joined)

    return placed.groupBy("text_id").agg(F.collect_list(F.struct("a", "b")).alias("runs")).withColumn("runs", joined("runs"))


def with_runs(docs: DataFrame, units: Units, id_col: str, text_col: str) -> DataFrame:
    """``doc_id``, ``text`` and the ``runs`` that repeated windows cover there.

    The runs grow with the texts, so both are shuffled, at any size.
    """
    text = F.col(text_col)
    text_id = F.unhex(F.md5(F.coalesce(text, F.lit(""))))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), text_id.alias("text_id"))
    runs = repeated_runs(docs, units, text_col)
    return join_salted(rows, runs, "text_id", "left", salts=8)


def merged(runs: np.ndarray | list | None, size: int) -> np.ndarray:
    """Mask of the units that any of the runs covers."""
    edges = np.zeros(size + 1, np.int64)
    if runs is not None and len(runs):
        at = np.array([(r["a"], r["b"]) for r in runs])
        np.add.at(edges, at[:, 0], 1)
        np.add.at(edges, at[:, 1], -1)
    return np.cumsum(edges[:-1]) > 0
