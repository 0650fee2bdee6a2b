"""Phrases of two and three words that belong together, mined from a corpus.

Words are numbered by frequency, so the pairs that matter most have small
numbers.  A task counts its pairs in square tiles of numbers: where a tile is
well filled, one array cell per pair is counted directly; elsewhere the pairs
are sorted and runs of equal ones counted.  Frequent pairs are then numbered
by frequency themselves, and pairs of such a pair and the word that follows
it are counted the same way, which gives the phrases of three words.

Tasks look words and pairs up in dictionaries of bounded size, which hold the
most frequent ones.  Any further word is known by a hash, and any further pair
by its two words, and both are counted by sorting alone, so nothing is left out.

Texts: A-Z count as lower case; null counts as empty, and a null language as
``und``.  Repeated rows count as often as they stand there.  An empty table
gives an empty result.  Only the named columns are read, so further ones can't
clash with the operator's own.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billshift.llm.common import arrow_schema, saved, ship_package

# Phrases don't reach across these.
MARKS = b".,;:!?\n\x0b\x0c\r"
BREAK = b"\xff"  # stands for a mark or the end of a text; no UTF-8 text contains it
FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + MARKS, b"abcdefghijklmnopqrstuvwxyz" + BREAK * len(MARKS))

# Entries of the dictionaries that every task holds.
WORDS_HELD = 1 << 19
PAIRS_HELD = 1 << 21
# Words beyond the dictionary have their hash as number, above all ranks.
HASHED = 1 << 62
# Bits that tell most rare pairs beyond the dictionary from frequent ones.
PAIR_BITS = 1 << 27

TILE = 512  # numbers a side
COUNTED_AT_ONCE = 1_000_000
WORDS_COUNTED_AT_ONCE = 500_000
TEXT_AT_ONCE = 1 << 22


def text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """The words of a few MB of texts of one language at a time, with breaks in between."""
    for batch in batches:
        of_lang = defaultdict(list)
        for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
            of_lang[lang].append(text)
        for lang, texts in of_lang.items():
            start, size = 0, 0
            for end, text in enumerate(texts, 1):
                size += len(text)
                if size > TEXT_AT_ONCE or end == len(texts):
                    block = BREAK.join(t.encode() for t in texts[start:end]).translate(FOLDED)
                    yield lang, block.replace(BREAK, b" " + BREAK + b" ").split()
                    start, size = end, 0


def map_blocks(docs: DataFrame, blocks: Callable[[Iterator], Iterable[list]], schema: str) -> DataFrame:
    """Apply a generator to each partition's text blocks; it yields lists of columns."""
    ship_package(docs.sparkSession)
    arrow = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in blocks(text_blocks(batches)):
            for start in range(0, len(columns[0]), 100_000):
                part = [pa.array(c[start : start + 100_000], type=f.type) for c, f in zip(columns, arrow)]
                yield pa.RecordBatch.from_arrays(part, schema=arrow)

    return docs.mapInArrow(run, schema)


def count_words(docs: DataFrame) -> DataFrame:
    """``lang``, ``word`` and ``n``; a null word stands for all words of the language."""

    def rows(blocks):
        counts: dict[str, Counter] = defaultdict(Counter)
        for lang, words in blocks:
            counts[lang].update(words)
            if sum(map(len, counts.values())) > WORDS_COUNTED_AT_ONCE:
                yield from listed(counts)
                counts.clear()
        yield from listed(counts)

    def listed(counts):
        for lang, found in counts.items():
            found.pop(BREAK, None)
            words = [None, *(word.decode() for word in found)]
            yield [[lang] * len(words), words, [found.total(), *found.values()]]

    return map_blocks(docs, rows, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def ranked(table: DataFrame, name: str) -> DataFrame:
    """The saved table with ``rank``, from 0 in descending order of ``n``.

    Sorted partitions number their own rows; only their sizes reach the driver.
    """
    rest = [c for c in table.columns if c != "n"]
    table = saved(table.sort(F.desc("n"), *rest).withColumn("_at", F.monotonically_increasing_id()), name)
    partition = F.shiftright("_at", 33)
    before, offsets = 0, {}
    for row in sorted(table.groupBy(partition.alias("p")).count().collect()):
        offsets[row["p"]] = before - (row["p"] << 33)
        before += row["count"]
    offset = F.element_at(F.create_map(*[F.lit(x).cast("long") for pair in offsets.items() for x in pair]), partition)
    return table.withColumn("rank", F.col("_at") + (offset if offsets else F.lit(0))).drop("_at")


class WordNumbers(dict):
    """Numbers of one language's words: -1 for a break, and a hash for what the dictionary lacks."""

    def __init__(self, known: dict[bytes, int], lang: str, complete: bool):
        import xxhash

        super().__init__(known)
        self[BREAK] = -1
        self.complete = complete
        self.hash = xxhash.xxh64_intdigest
        self.seed = self.hash(lang.encode(), 42)

    def __missing__(self, word: bytes) -> int:
        # A word that a complete dictionary lacks is rare, and so is every phrase with it.
        return -1 if self.complete else self.hash(word, self.seed) % HASHED + HASHED


def hashed_number() -> Column:
    """The number that tasks give a word outside their dictionary."""
    return F.xxhash64("lang", "word").bitwiseAND(F.lit(HASHED - 1)).bitwiseOR(F.lit(HASHED))


def runs(*columns: np.ndarray) -> list[np.ndarray]:
    """The distinct rows of the columns and how often each occurs, by sorting."""
    if len(columns[0]) == 0:
        return [*columns, np.zeros(0, np.int64)]
    if len(columns) == 1:
        columns = [np.sort(columns[0])]
    else:
        order = np.lexsort(columns[::-1])
        columns = [c[order] for c in columns]
    new = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    starts = np.concatenate([[0], np.flatnonzero(new) + 1])
    return [*(c[starts] for c in columns), np.diff(starts, append=len(columns[0]))]


def count_tiles(a: np.ndarray, b: np.ndarray) -> list[np.ndarray]:
    """The distinct pairs of numbers below 2**31, and how often each occurs."""
    width = int(b.max(initial=0)) // TILE + 1
    tile = a // TILE * width + b // TILE
    members = np.bincount(tile)
    filled = np.flatnonzero(members > TILE * TILE // 8)
    slot = np.full(len(members), -1)
    slot[filled] = np.arange(len(filled))
    slot = slot[tile]
    dense = slot >= 0
    cells = np.bincount((slot[dense] * TILE + a[dense] % TILE) * TILE + b[dense] % TILE)
    used = np.flatnonzero(cells)
    at = filled[used // TILE**2]
    codes, n = runs(a[~dense] << 32 | b[~dense])
    return [
        np.concatenate([at // width * TILE + used // TILE % TILE, codes >> 32]),
        np.concatenate([at % width * TILE + used % TILE, codes & 0xFFFFFFFF]),
        np.concatenate([cells[used], n]),
    ]


class PairRanks:
    """Ranks of the pairs held, and a hint whether a further pair may be frequent.

    ``held`` has two rows of word numbers, in order of the pairs' frequency, and
    ``bits`` a bit per remainder that a further frequent pair leaves.
    """

    def __init__(self, held: np.ndarray, bits: np.ndarray):
        codes = held[0] << 32 | held[1]
        self.rank = np.argsort(codes)
        self.codes = codes[self.rank]
        self.held = held
        self.bits = bits

    def find(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per pair its rank or -1, and whether it may be frequent."""
        both = (a >= 0) & (b >= 0)
        rank = np.full(len(a), -1)
        if len(self.codes):
            short = np.flatnonzero(both & (a < WORDS_HELD) & (b < WORDS_HELD))
            codes = a[short] << 32 | b[short]
            at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
            found = self.codes[at] == codes
            rank[short[found]] = self.rank[at[found]]
        frequent = rank >= 0
        if len(self.bits):
            rest = np.flatnonzero(both & ~frequent)
            bit = (a[rest] % PAIR_BITS * 31 + b[rest] % PAIR_BITS) % PAIR_BITS
            frequent[rest] = self.bits[bit >> 6] >> (bit & 63) & 1 == 1
        return rank, frequent


def number_blocks(blocks: Iterator, known: dict[str, dict[bytes, int]], complete: bool) -> Iterator[np.ndarray]:
    """The words' numbers, -1 for each break, about a million at a time."""
    numbers: dict[str, WordNumbers] = {}
    waiting, size = [], 0
    for lang, words in blocks:
        if lang not in numbers:
            numbers[lang] = WordNumbers(known.get(lang, {}), lang, complete)
        waiting.append(np.fromiter(map(numbers[lang].__getitem__, words), np.int64, len(words)))
        waiting.append(np.array([-1]))
        size += len(words)
        if size > COUNTED_AT_ONCE:
            yield np.concatenate(waiting)
            waiting, size = [], 0
    if waiting:
        yield np.concatenate(waiting)


def count_pairs(docs: DataFrame, known, complete: bool) -> DataFrame:
    """``a``, ``b`` (numbers of words in a row) and ``n``."""

    def rows(blocks):
        for numbers in number_blocks(blocks, known.value, complete):
            a, b = numbers[:-1], numbers[1:]
            held = (a >= 0) & (b >= 0) & (a < WORDS_HELD) & (b < WORDS_HELD)
            yield count_tiles(a[held], b[held])
            further = (a >= 0) & (b >= 0) & ~held
            yield runs(a[further], b[further])

    return map_blocks(docs, rows, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def count_triples(docs: DataFrame, known, complete: bool, pairs) -> DataFrame:
    """``a``, ``b``, ``c`` and ``n`` of the phrases whose two pairs may both be frequent."""

    def rows(blocks):
        ranks = pairs.value
        for numbers in number_blocks(blocks, known.value, complete):
            rank, frequent = ranks.find(numbers[:-1], numbers[1:])
            both = np.flatnonzero(frequent[:-1] & frequent[1:])
            pair, last = rank[both], numbers[both + 2]
            held = (pair >= 0) & (last < WORDS_HELD)
            pair, last, n = count_tiles(pair[held], last[held])
            yield [ranks.held[0][pair], ranks.held[1][pair], last, n]
            further = both[~held]
            yield runs(numbers[further], numbers[further + 1], numbers[further + 2])

    counted = map_blocks(docs, rows, "a long, b long, c long, n long")
    return counted.groupBy("a", "b", "c").agg(F.sum("n").alias("n"))


def held_words(words: DataFrame) -> dict[str, dict[bytes, int]]:
    """The dictionary of the most frequent words; its size is bounded."""
    known: dict[str, dict[bytes, int]] = defaultdict(dict)
    rows = words.where(F.col("rank") < WORDS_HELD).select("lang", "word", "rank").toArrow()
    for lang, word, rank in zip(*(column.to_pylist() for column in rows.columns)):
        known[lang][word.encode()] = rank
    return dict(known)


def held_pairs(pairs: DataFrame) -> PairRanks:
    """The dictionary of the most frequent pairs, and the bits of the others; both are bounded."""
    held = (F.col("rank") < PAIRS_HELD) & (F.col("a") < WORDS_HELD) & (F.col("b") < WORDS_HELD)
    rows = pairs.where(held).select("rank", "a", "b").toArrow()
    bit = (F.col("a") % PAIR_BITS * 31 + F.col("b") % PAIR_BITS) % PAIR_BITS
    bits = pairs.where(~held).select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("at"))
    found = bits.agg(F.expr("bit_or(shiftleft(1L, CAST(bit & 63 AS INT)))").alias("bits")).toArrow()
    table = np.zeros(PAIR_BITS >> 6 if found.num_rows else 0, np.int64)
    table[found["at"].to_numpy()] = found["bits"].to_numpy()
    order = np.argsort(rows["rank"].to_numpy())
    return PairRanks(np.array([rows["a"].to_numpy()[order], rows["b"].to_numpy()[order]]), table)


def cut_score(l: str, r: str) -> Column:
    """floor(1000000 * a**2 / (l * r)), exactly: products may be longer than 64 bits."""
    a, l, r = (f"CAST({name} AS DECIMAL(19, 0))" for name in ("a", l, r))
    return F.expr(f"(1000000 * ({a} * {a})) DIV ({l} * {r})")


def best_phrases(
    words: DataFrame, pairs: DataFrame, triples: DataFrame, totals: DataFrame, covered_percent: int, top: int
) -> DataFrame:
    """Score the counted phrases, leave out covered pairs and keep each language's first ones."""
    word = lambda at: words.select(
        F.col("number").alias(at), F.col("word").alias(f"word_{at}"), F.col("n").alias(f"n_{at}"), F.col("lang").alias(f"lang_{at}")
    )
    pair = lambda first, second: pairs.select(F.col("a").alias(first), F.col("b").alias(second), F.col("n").alias(f"n_{first}{second}"))
    longer = triples.select("a", "b", "n").union(triples.select("b", "c", "n")).groupBy("a", "b").agg(F.max("n").alias("longer"))
    covered = F.coalesce(100 * F.col("longer") >= covered_percent * F.col("n_ab"), F.lit(False))
    two = pair("a", "b").join(longer, ["a", "b"], "left").where(~covered).join(word("a"), "a").join(word("b"), "b")
    two = two.select(
        F.col("lang_a").alias("lang"),
        F.concat_ws(" ", "word_a", "word_b").alias("phrase"),
        F.col("n_ab").alias("a"),
        F.col("n_a").alias("l"),
        F.col("n_b").alias("r"),
    ).withColumn("score", cut_score("l", "r"))

    three = triples.join(pair("a", "b"), ["a", "b"]).join(pair("b", "c"), ["b", "c"])
    three = three.join(word("a"), "a").join(word("b"), "b").join(word("c"), "c").select(
        F.col("lang_a").alias("lang"),
        F.concat_ws(" ", "word_a", "word_b", "word_c").alias("phrase"),
        F.col("n").alias("a"),
        "n_a",
        "n_bc",
        "n_ab",
        "n_c",
    )
    early, late = cut_score("n_a", "n_bc"), cut_score("n_ab", "n_c")
    three = three.withColumn("early", early).withColumn("late", late)
    choose = lambda one, other: F.when(F.col("early") <= F.col("late"), F.col(one)).otherwise(F.col(other))
    three = three.select(
        "lang", "phrase", "a", choose("n_a", "n_ab").alias("l"), choose("n_bc", "n_c").alias("r"), F.least("early", "late").alias("score")
    )

    best_first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    found = two.union(three).withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
    return found.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def mine_phrases(
    docs: DataFrame, least: int = 10, covered_percent: int = 50, top: int = 2000, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """The phrases of each language whose words stand together most exclusively.

    Candidates occur ``least`` times or more (``a``).  Each is cut in two, and
    scored by a*a*1000000 / (l*r), where ``l`` and ``r`` count all occurrences
    of the parts; the cut that scores lowest counts, the earlier one of equals.
    A pair is left out if at least ``covered_percent`` of its occurrences are
    part of one longer candidate.  Returned are the first ``top`` phrases a
    language by score, then ``a``, then the phrase: ``lang``, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language), ``score``.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))

    counted = saved(count_words(texts).where((F.col("n") >= least) | F.col("word").isNull()), "words")
    totals = counted.where("word IS NULL").select("lang", "n")
    words = ranked(counted.where("word IS NOT NULL"), "ranked-words")
    complete = words.count() <= WORDS_HELD
    known = context.broadcast(held_words(words))
    number = F.when(F.col("rank") < WORDS_HELD, F.col("rank")).otherwise(hashed_number())
    words = words.select(number.alias("number"), "lang", "word", "n")

    pairs = ranked(count_pairs(texts, known, complete).where(F.col("n") >= least), "pairs")
    frequent = context.broadcast(held_pairs(pairs))
    triples = saved(count_triples(texts, known, complete, frequent).where(F.col("n") >= least), "triples")
    return best_phrases(words, pairs, triples, totals, covered_percent, top)
