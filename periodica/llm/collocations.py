"""Collocations: phrases of two or three words that occur together more than their parts suggest.

The texts are read as a weighted de Bruijn graph.  Its nodes are pairs of
neighbouring words; an edge joins two overlapping pairs and stands for three
words in a row.  Only edges are counted.  Where a piece of text ends, the edge
that would follow is kept as an end, so that

* a pair occurs as often as edges and ends leave its node, and
* a word occurs as often as pairs, and ends, start with it.

A pair that one edge always follows is a node with a single way on: it is
compacted into that edge, which then stands for both.

Each task builds the graph of a few megabytes of text and sends every other task
only that task's nodes, each with its edges, as word lists and small numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from periodica.llm.batches import joinable, utf8

END = b"\xff"  # never part of UTF-8 text
PIECE_ENDS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", END * 10)
PARTS = "lang string, bucket long, width int, letters binary, lengths binary, codes binary, counts binary"
LETTER_HASHES = np.random.default_rng(1).integers(0, 1 << 64, (64, 256), np.uint64)
COUNTED = "lang string, width int, phrase string, n long, first_n long, after_n long, compacted boolean"


def _runs(text: bytes, max_bytes: int) -> Iterator[bytes]:
    """The text in runs of about ``max_bytes``, cut only where a piece ends."""
    at = 0
    while at < len(text):
        end = text.rfind(END, at, at + max_bytes) + 1 or text.find(END, at + max_bytes) + 1 or len(text)
        yield text[at:end]
        at = end


def _encoded(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct words in order of appearance, and each word's place among them."""
    coded = words.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy().astype(np.int64)


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the words, one after the other, and the words' lengths."""
    offsets = np.frombuffer(words.buffers()[1], np.int64)[:len(words) + 1]
    return np.frombuffer(words.buffers()[2], np.uint8)[:offsets[-1]], np.diff(offsets)


def _words(letters: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.r_[0, np.cumsum(lengths)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])


def _hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word (none is empty): the sum of a random number for each byte at its place."""
    letters, lengths = _letters(words)
    starts = np.cumsum(lengths) - lengths
    place = (np.arange(len(letters)) - np.repeat(starts, lengths)) % len(LETTER_HASHES)
    return np.add.reduceat(LETTER_HASHES[place, letters], starts)


def text_graph(text: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The graph of a text whose pieces end with END: words, edges as rows of three word numbers, and their counts.

    Number 0 is the end of a piece.  Every word of the text starts one edge.
    """
    words, codes = _encoded(pa.array([END, *text.replace(END, b" \xff ").split(), END, END], pa.large_binary()))
    first, second, third = codes[1:-2], codes[2:-1], codes[3:]
    third = np.where(second == 0, 0, third)
    starts = first > 0
    edges, counts = _summed([first[starts], second[starts], third[starts]], np.ones(starts.sum(), np.int64), len(words))
    return words, edges, counts


def _summed(columns: list[np.ndarray], counts: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of numbers below ``base``, in order, with the sums of their counts."""
    if not len(counts):
        return np.zeros((0, len(columns)), np.int64), counts
    key, tops = columns[0], []
    for column in columns[1:]:
        if (int(key.max()) + 1) * base >= 1 << 63:
            top, key = np.unique(key, return_inverse=True)
            tops.append(top)
        else:
            tops.append(None)
        key = key * base + column
    order = np.argsort(key, kind="stable")
    key = key[order]
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    key, out = key[starts], []
    for top in reversed(tops):
        out.append(key % base)
        key = key // base if top is None else top[key // base]
    return np.stack([key, *reversed(out)], axis=1), np.add.reduceat(counts[order], starts)


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers of 0 or more, compressed: their type, their count, and they."""
    small = numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))
    return small.dtype.char.encode() + len(small).to_bytes(8, "little") + pa.compress(small.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    kind, n = np.dtype(data[:1].decode()), int.from_bytes(data[1:9], "little")
    return np.frombuffer(pa.decompress(data[9:], n * kind.itemsize, "zstd", asbytes=True), kind)


def _dealt(lang: str, words: pa.Array, rows: np.ndarray, counts: np.ndarray, buckets: int) -> Iterator[dict]:
    """The rows of a graph in parts, by a hash of the words that start them: two of an edge, or a single word."""
    hashes = _hashes(words)
    mixed = hashes[rows[:, 0]]
    if rows.shape[1] > 1:
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[rows[:, 1]]
    bucket = ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    starts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    for part in np.split(order, starts[1:]) if len(order) else []:
        used, codes = np.unique(rows[part].T.ravel(), return_inverse=True)
        letters, lengths = _letters(words.take(pa.array(used)))
        yield {"lang": lang, "bucket": int(bucket[part[0]]), "width": rows.shape[1], "letters": _packed(letters),
               "lengths": _packed(lengths), "codes": _packed(codes), "counts": _packed(counts[part])}


def _graph_parts(batches: Iterator[pa.RecordBatch], buckets: int, run_bytes: int) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("lang", pa.string()), ("bucket", pa.int64()), ("width", pa.int32()), ("letters", pa.binary()),
                        ("lengths", pa.binary()), ("codes", pa.binary()), ("counts", pa.binary())])
    for batch in batches:
        texts: dict[str, list[bytes]] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            texts.setdefault(lang, []).append(text)
        for lang, some in texts.items():
            for run in _runs(END.join(some).lower().translate(PIECE_ENDS), run_bytes):
                words, edges, counts = text_graph(run)
                single, flows = _summed([edges[:, 0]], counts, len(words))
                parts = [*_dealt(lang, words, edges, counts, buckets), *_dealt(lang, words, single, flows, buckets)]
                if parts:
                    yield pa.RecordBatch.from_pylist(parts, schema)


def _merged(parts: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Parts of one kind from all tasks as one: words (number 0 is the end of a piece), rows and counts."""
    width = parts.column("width")[0].as_py()
    words, codes, counts, held = [pa.array([END], pa.large_binary())], [], [], 1
    for row in parts.select(["letters", "lengths", "codes", "counts"]).to_pylist():
        letters, lengths, numbers, sums = map(_unpacked, row.values())
        words.append(_words(letters, lengths))
        codes.append(numbers.reshape(width, -1).astype(np.int64) + held)
        counts.append(sums.astype(np.int64))
        held += len(lengths)
    distinct, place = _encoded(pa.concat_arrays(words))
    return distinct, *_summed(list(place[np.concatenate(codes, axis=1)]), np.concatenate(counts), len(distinct))


def _counted(parts: pa.Table, min_count: int) -> pa.Table:
    """Frequent phrases of one bucket: its words, or its pairs and the edges that follow them.

    ``first_n`` counts the phrase without its last word, ``after_n`` the most frequent triple that
    starts with it.
    A row of width 0 sums the occurrences of all the bucket's words.
    """
    lang, width = parts.column("lang")[0].as_py(), parts.column("width")[0].as_py()
    words, rows, counts = _merged(parts)
    schema = pa.schema([("lang", pa.string()), ("width", pa.int32()), ("phrase", pa.string()), ("n", pa.int64()),
                        ("first_n", pa.int64()), ("after_n", pa.int64()), ("compacted", pa.bool_())])

    def table(size: int, chosen: np.ndarray, n: np.ndarray, first_n=None, after_n=None, compacted=None) -> pa.Table:
        phrases = pc.binary_join_element_wise(*(words.take(pa.array(column)) for column in chosen.T[:size]),
                                              pa.scalar(b" ", pa.large_binary())).cast(pa.large_string()).cast(pa.string())
        return pa.table([pa.array([lang] * len(n), pa.string()), pa.array([size] * len(n), pa.int32()), phrases, n]
                        + [pa.nulls(len(n), field.type) if values is None else pa.array(values)
                           for values, field in zip((first_n, after_n, compacted), list(schema)[4:], strict=True)],
                        schema=schema)

    if width == 1:
        often = counts >= min_count
        total = pa.Table.from_pylist([{"lang": lang, "width": 0, "phrase": "", "n": int(counts.sum())}], schema)
        return pa.concat_tables([total, table(1, rows[often], counts[often])])
    starts = np.flatnonzero(np.r_[True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)])
    flows = np.add.reduceat(counts, starts)
    ways = np.diff(np.r_[starts, len(rows)])
    edges = (rows[:, 2] > 0) & (counts >= min_count)
    widest = np.maximum.reduceat(np.where(edges, counts, 0), starts)
    unary = (ways == 1) & (rows[starts, 2] > 0)
    node = np.repeat(np.arange(len(starts)), ways)
    pairs = (rows[starts, 1] > 0) & (flows >= min_count) & ~unary
    return pa.concat_tables([
        table(2, rows[starts[pairs]], flows[pairs], after_n=widest[pairs]),
        table(3, rows[edges], counts[edges], first_n=flows[node[edges]], compacted=unary[node[edges]])])


def phrase_counts(docs: DataFrame, min_count: int = 10, text_col: str = "text", lang_col: str = "lang",
                  bucket_bytes: int = 8 << 20, run_bytes: int = 4 << 20) -> DataFrame:
    """Exact counts of all words, pairs and triples that occur at least ``min_count`` times in their language.

    Columns: lang, width (words in the phrase), phrase, n, first_n, after_n, compacted; see the module for
    the graph they come from.  The row of width 0 counts all words of the language.  A compacted triple
    stands for its first two words, too, which have no row of their own.

    ``bucket_bytes`` is the text whose distinct edges one task merges at a time.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), utf8(F.col(text_col)).alias("text"))
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = 1 + size // bucket_bytes
    parts = texts.mapInArrow(lambda batches: _graph_parts(batches, buckets, run_bytes), PARTS)
    return parts.groupBy("lang", "bucket", "width").applyInArrow(lambda part: _counted(part, min_count), COUNTED)


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 a² / (left · right)), exact: counts may have 16 digits."""
    wide = [side.cast("decimal(19,0)") for side in (a, left, right)]
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (wide[0] * wide[0]), wide[1] * wide[2])


def collocations(docs: DataFrame, min_count: int = 10, top: int = 2000, absorbed_percent: int = 50,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts together.

    Texts are lower-cased (A-Z), cut into pieces at ``. , ; : ! ?`` and line ends, and into words at spaces
    and tabs.  A phrase of two or three words counts from ``min_count`` occurrences within pieces.  Cut into
    two parts that occur l and r times, it scores a² / (l · r) in millionths; its worst cut counts, the
    first of equal ones.  A phrase goes if a longer one around it has ``absorbed_percent`` of its occurrences.

    Returns lang, rank, phrase, a, l, r, n (words of the language) and score; ties in score go to the
    more frequent phrase, then by spelling.  Null texts are empty, a null language is ``und``, and other
    columns do not matter.
    """
    counted = phrase_counts(docs, min_count, text_col, lang_col).checkpoint()
    total = counted.filter("width = 0").groupBy("lang").agg(F.sum("n").alias("total"))
    words = counted.filter("width = 1").select("lang", F.col("phrase").alias("word"), F.col("n").alias("word_n"))
    first, last = F.substring_index("phrase", " ", 1), F.substring_index("phrase", " ", -1)
    triples = (counted.filter("width = 3")
               .withColumns({"head": F.substring_index("phrase", " ", 2), "tail": F.substring_index("phrase", " ", -2)}))
    pairs = counted.filter("width = 2").select("lang", "phrase", "n", "after_n")
    nodes = pairs.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("tail_n")).union(
        triples.filter("compacted").select("lang", "head", "n"))
    triples = triples.join(joinable(nodes), ["lang", "tail"]).select("lang", "phrase", "n", "first_n", "tail_n")
    before = (counted.filter("width = 3").groupBy("lang", F.substring_index("phrase", " ", -2).alias("phrase"))
              .agg(F.max("n").alias("before_n")))
    longer = F.greatest("after_n", F.coalesce("before_n", F.lit(0)))
    pairs = (pairs.join(before, ["lang", "phrase"], "left").filter(longer * 100 < F.col("n") * absorbed_percent)
             .select("lang", "phrase", "n", F.lit(None).cast("long").alias("first_n"), F.lit(None).cast("long").alias("tail_n")))
    phrases = triples.union(pairs).withColumns({"first": first, "last": last})
    for side in ("first", "last"):
        phrases = phrases.join(joinable(words.withColumnsRenamed({"word": side, "word_n": f"{side}_word_n"})), ["lang", side])
    # After the first word, and before the last: for a pair that is the same cut.
    cuts = [(F.col("first_word_n"), F.coalesce("tail_n", "last_word_n")), (F.coalesce("first_n", "first_word_n"), F.col("last_word_n"))]
    cuts = [F.struct(_score(F.col("n"), left, right).alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r"))
            for k, (left, right) in enumerate(cuts, 1)]
    scored = phrases.select("lang", "phrase", F.col("n").alias("a"), F.least(*cuts).alias("cut")).select("lang", "phrase", "a", "cut.*")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Ranked in parts first, so that no task sorts all phrases of a language.
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    some = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best))).filter(F.col("rank") <= top)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).filter(F.col("rank") <= top)
    return ranked.join(F.broadcast(total), "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
