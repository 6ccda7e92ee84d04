"""Scores texts with a hierarchical Pitman-Yor language model.

Each context is a restaurant in which the words that followed it are customers. A new
table of a word there sends one customer to the parent restaurant, which all contexts
share, and a new table there spells the word: byte by byte in restaurants for the two
bytes before, whose parents are those for the one byte before, and so on. Gibbs sampling
draws the seating of each word anew given all others, and the probabilities of
several seatings are averaged.

The contexts in these restaurants are the frequent words; all rare words share one. So all
contexts of a word can lie in one group of words, and what such groups need of each other are
the totals of a bounded number of restaurants. Frequent words are scored where the texts
are; all others meet their counts in a shuffle.

Each rare word is a context of its own as well, a restaurant without discount whose parent is the
shared one. After a rare word c, seen N times and n of them before w, the probability of w is
(n + RARE_STRENGTH * shared) / (N + RARE_STRENGTH). N is known where c is scored, and n is kept with
whichever of the two words is rare, so this needs no shuffle of its own.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payweave.llm.common import stored
from payweave.llm.word_hashes import SPACES, hash_words

#: A word is frequent if at least this part of all training tokens are it: at most 1000 are.
FREQUENT = 0.001
#: Words are dealt into groups so that a group has about so many tokens.
GROUP_TOKENS = 2_000_000
#: Texts that a task takes together; words are counted once in them.
TEXT_BYTES = 1 << 22
MOST_TEXTS = 1 << 16
STRENGTH = 1.0
#: The same for the restaurants of single rare words, whose few customers tell less.
RARE_STRENGTH = 32.0
SETTLING_ROUNDS = 2
SEATINGS = 3
#: Chances are summed over tasks as whole numbers of such parts, in any order alike.
PARTS = 10 ** 15
#: Up to so many customers of a word, the number of its tables is drawn from its exact law.
EXACT_CUSTOMERS = 256
#: Stands for the end of a text; no word holds a space.
END = " "


# ---------------------------------------------------------------- seating

@functools.lru_cache(maxsize=8)
def _arrangements(discount: float) -> np.ndarray:
    """Log weight of all ways to seat c customers at t tables, at [c, t]."""
    size = EXACT_CUSTOMERS + 1
    out = np.full((size, size), -np.inf)
    out[1, 1] = 0.0
    tables = np.arange(size)
    with np.errstate(divide="ignore"):
        for c in range(1, size - 1):
            joined = np.log(np.maximum(c - discount * tables, 0)) + out[c]
            out[c + 1] = np.logaddexp(joined, np.concatenate([[-np.inf], out[c, :-1]]))
    return out


def draw_tables(customers: np.ndarray, weight: np.ndarray, discount: float,
                rng: np.random.Generator) -> np.ndarray:
    """A draw of the number of tables at which each word's customers sit.

    ``weight`` is what a new table of the word weighs, against 1 for each seated customer less
    ``discount`` for each table. Customers beyond the first EXACT_CUSTOMERS come in
    parties of a sixteenth of those seated, of whom a binomial number open tables.
    """
    tables = np.minimum(customers, 1)
    seated = np.minimum(customers, EXACT_CUSTOMERS)
    laws = _arrangements(round(discount, 4))
    order = np.argsort(seated, kind="stable")
    borders = np.searchsorted(seated[order], np.arange(2, EXACT_CUSTOMERS + 2))
    for c in range(2, EXACT_CUSTOMERS + 1):
        own = order[borders[c - 2]:borders[c - 1]]
        for start in range(0, len(own), (1 << 20) // c):
            rows = own[start:start + (1 << 20) // c]
            odds = laws[c, 1:c + 1] + np.log(weight[rows])[:, None] * np.arange(1, c + 1)
            odds = np.exp(odds - odds.max(axis=1, keepdims=True)).cumsum(axis=1)
            tables[rows] = 1 + (odds < rng.random((len(rows), 1)) * odds[:, -1:]).sum(axis=1)
    rows = np.flatnonzero(customers > EXACT_CUSTOMERS)
    seated = seated[rows]
    while len(rows):
        party = np.minimum(seated // 16, customers[rows] - seated)
        opens = weight[rows] / (weight[rows] + seated - discount * tables[rows])
        tables[rows] += rng.binomial(party, opens)
        seated = seated + party
        rows, seated = rows[seated < customers[rows]], seated[seated < customers[rows]]
    return tables


def _discount(once, twice) -> float:
    """The discount that the numbers of words seen once and twice suggest."""
    return round(float(np.clip(once / max(once + 2 * twice, 1), 0.1, 0.9)), 4)


@dataclass(frozen=True)
class Spelling:
    """Log10 probability of each byte, or a word's end, after the two before it."""

    codes: np.ndarray
    costs: np.ndarray

    def __call__(self, words: pa.Array) -> np.ndarray:
        """Log10 probability of each word, spelled to its end."""
        if not len(words):
            return np.zeros(0)
        data, offsets = _bytes_of(words)
        marked = _with_ends(self.codes[data], offsets)
        costs = self.costs[marked[:-2], marked[1:-1], marked[2:]]
        # Nothing of the word before counts for a word's first byte.
        starts = offsets[:-1] + np.arange(len(words))
        costs[starts] = self.costs[0, 0, marked[2:][starts]]
        return np.add.reduceat(costs.astype(np.float64), starts)


def _bytes_of(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all words, and where each word begins in them. The end of a text has none."""
    words = pc.if_else(pc.equal(words, END), "", words).cast(pa.large_binary())
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int64)[words.offset:words.offset + len(words) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _with_ends(codes, offsets):
    """The codes of consecutive words with code 0 after each word, and two before all."""
    out = np.zeros(len(codes) + len(offsets) + 1, np.int64)
    word = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    out[2 + np.arange(len(codes)) + word] = codes
    return out


def spelling_runs(words: pa.Array, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of three symbols in the words, and how often each occurs in ``times`` copies.

    Symbol 0 is a word's end, also before its start; byte b is symbol b + 1.
    """
    data, offsets = _bytes_of(words)
    marked = _with_ends(data.astype(np.int64) + 1, offsets)
    before = marked[:-2].copy()
    before[offsets[:-1] + np.arange(len(words))] = 0
    runs = (before * 257 + marked[1:-1]) * 257 + marked[2:]
    distinct, place = np.unique(runs, return_inverse=True)
    return distinct, np.bincount(place, np.repeat(times, np.diff(offsets) + 1),
                                 len(distinct)).astype(np.int64)


def learn_spelling(runs: np.ndarray, times: np.ndarray, seed: int = 0) -> Spelling:
    """Byte restaurants seated by Gibbs sampling, from distinct runs of three symbols."""
    rng = np.random.default_rng(seed)
    symbols = np.unique(np.concatenate([[0], runs % 257, runs // 257 % 257, runs // 257 ** 2]))
    codes = np.full(257, len(symbols))
    codes[symbols] = np.arange(len(symbols))
    k = len(symbols) + 1  # the last stands for all symbols not seen
    base = np.full(k, 1 / 257)
    base[-1] = max(257 - len(symbols), 1) / 257
    levels = [np.zeros((k,) * n, np.int64) for n in (1, 2, 3)]
    levels[2][codes[runs // 257 ** 2], codes[runs // 257 % 257], codes[runs % 257]] = times
    tables = [np.zeros_like(x) for x in levels]
    tables[2] = np.minimum(levels[2], 1)
    mean = np.zeros((k, k, k))
    discount = _discount((times == 1).sum(), (times == 2).sum())
    for sweep in range(SETTLING_ROUNDS + SEATINGS):
        for n in (1, 0):
            levels[n] = tables[n + 1].sum(axis=0)
            if not sweep:
                tables[n] = np.minimum(levels[n], 1)
        chances = base
        for n in range(3):
            new = STRENGTH + discount * tables[n].sum(axis=-1, keepdims=True)
            seen = np.nonzero(levels[n])
            weight = new * chances
            tables[n][seen] = draw_tables(levels[n][seen], weight[seen], discount, rng)
            new = STRENGTH + discount * tables[n].sum(axis=-1, keepdims=True)
            chances = (levels[n] - discount * tables[n] + new * chances) \
                / (STRENGTH + levels[n].sum(axis=-1, keepdims=True))
        if sweep >= SETTLING_ROUNDS:
            mean += chances / SEATINGS
    mean[..., -1] /= max(257 - len(symbols), 1)
    return Spelling(codes[1:], np.log10(mean).astype(np.float32))


@dataclass(frozen=True)
class Totals:
    """What the seating of one word needs to know of all others."""

    customers: np.ndarray
    tables: np.ndarray
    parent_customers: float
    parent_tables: float
    discount: float
    parent_discount: float
    #: The chance to spell one of the known words.
    spelled: float = 0.0

    @property
    def new_table(self) -> np.ndarray:
        return STRENGTH + self.discount * self.tables

    @property
    def back_off(self) -> np.ndarray:
        """The part of each context's probability that its parent deals out."""
        return self.new_table / (STRENGTH + self.customers)

    @property
    def parent_new_table(self) -> float:
        return STRENGTH + self.parent_discount * self.parent_tables

    def parent_chance(self, customers, tables, spelled):
        return (customers - self.parent_discount * tables + self.parent_new_table * spelled) \
            / (STRENGTH + self.parent_customers)


@dataclass(frozen=True)
class Seating:
    """The totals from which all words are seated, and those of the seatings that this gives.

    Each word is seated from the first on its own; with the second, which are averages,
    all probabilities in a context add up to one.
    """

    given: Totals
    totals: Totals
    spelling: Spelling


def seat_words(word, context, count, spelled, totals: Totals, seed: int):
    """Tables, and customers and tables at the parent, of words in their contexts.

    ``word`` numbers the words of which ``count`` followed ``context``. The numbers are
    sums over SEATINGS seatings, the first one after a draw that is left out.
    """
    rng = np.random.default_rng(seed)
    tables, size = np.ones(len(count), np.int64), len(spelled)
    up = np.bincount(word, tables, size).astype(np.int64)
    up_tables = np.minimum(up, 1)
    sums = [0, 0, 0]
    for turn in range(1 + SEATINGS):
        weight = totals.new_table[context] * totals.parent_chance(up, up_tables, spelled)[word]
        tables = draw_tables(count, weight, totals.discount, rng)
        up = np.bincount(word, tables, size).astype(np.int64)
        up_tables = draw_tables(up, totals.parent_new_table * spelled, totals.parent_discount, rng)
        if turn:
            sums = [x + y for x, y in zip(sums, (tables, up, up_tables))]
    return sums


# ---------------------------------------------------------------- words in texts

def text_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Codes of all tokens, the text that each is in, and the words that the codes stand for.

    Words are what lies between ASCII white space, A-Z in lower case; each text ends with END.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.large_string()).fill_null("")))
    words, text = lists.flatten(), np.asarray(pc.list_parent_indices(lists))
    real = pc.greater(pc.binary_length(words), 0)
    words, text = words.filter(real), text[np.asarray(real)]
    encoded = words.dictionary_encode()
    codes = np.full(len(words) + len(texts), len(encoded.dictionary))
    codes[np.arange(len(words)) + text] = np.asarray(encoded.indices)
    lengths = np.bincount(text, minlength=len(texts)) + 1
    return codes, np.repeat(np.arange(len(texts)), lengths), \
        pa.concat_arrays([encoded.dictionary, pa.array([END], pa.large_string())])


def _text_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, size, rows = [], 0, 0
    for batch in batches:
        held.append(batch)
        size, rows = size + batch.nbytes, rows + batch.num_rows
        if size >= TEXT_BYTES or rows >= MOST_TEXTS // 2:
            yield pa.Table.from_batches(held).combine_chunks()
            held, size, rows = [], 0, 0
    if rows:
        yield pa.Table.from_batches(held).combine_chunks()


def _column(table: pa.Table, name: str) -> pa.Array:
    column = table.column(name).combine_chunks()
    return column if isinstance(column, pa.Array) else pa.concat_arrays(column.chunks)


def _contexts(codes, words, frequent):
    """The place of each word among the frequent ones, or 0, and the tokens before and after each."""
    place = np.asarray(pc.fill_null(pc.add(pc.index_in(words, frequent), 1), 0))
    end = [len(words) - 1]
    return place, np.concatenate([end, codes])[:-1], np.concatenate([codes, end])[1:]


def _hashes(words: pa.Array) -> np.ndarray:
    """A hash of 48 bits of each word; that of END is 0."""
    hashes, first = hash_words(words, SPACES)
    out = np.zeros(len(words), np.uint64)
    some = np.diff(first) > 0
    out[some] = hashes[first[:-1][some]] >> np.uint64(16)
    return out


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers of up to 48 bits in six bytes each."""
    return np.ascontiguousarray(numbers, "<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return out.view("<u8")[:, 0]


def _groups_of(hashes: np.ndarray, groups: int) -> np.ndarray:
    """The group that each word belongs to; END is in the first."""
    return (hashes % np.uint64(groups)).astype(np.int64)


def _pair_keys(word: np.ndarray, neighbour: np.ndarray) -> np.ndarray:
    """One number for a word and its neighbour: the hash of a rare word before it, or the place of
    a frequent word after it."""
    return neighbour.astype(np.uint64) + (word.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)


def _joined(words: pa.Array) -> bytes:
    """Words in one run of bytes, with line ends between them."""
    lines = pa.LargeListArray.from_arrays(pa.array([0, len(words)], pa.int64()), words)
    return pc.binary_join(lines, pa.scalar("\n", pa.large_string()))[0].as_py().encode()


def _split(joined: bytes) -> pa.Array:
    return pc.split_pattern(pa.array([joined.decode()], pa.large_string()), "\n").flatten()


def _frequent_words(texts: DataFrame) -> tuple[pa.Array, int]:
    """END and the words that make up the part FREQUENT of all tokens, and the number of tokens."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _text_groups(batches):
            codes, _, words = text_tokens(_column(table, "text"))
            n = np.bincount(codes, minlength=len(words))
            some = np.flatnonzero(n >= len(codes) * FREQUENT / 2)
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([words.take(pa.array(some)).cast(pa.string()), pa.nulls(1, pa.string())]),
                 pa.array([*n[some].tolist(), len(codes)])], ["word", "n"])

    counts = texts.select("text").mapInArrow(count, "word string, n bigint") \
        .groupBy("word").agg(F.sum("n").alias("n"))
    total = counts.where("word is null").first()
    total = total["n"] if total else 0
    rows = counts.where(F.col("n") >= max(total * FREQUENT, 1)).where(F.col("word") != END) \
        .orderBy("word").collect()
    return pa.array([END, *[r["word"] for r in rows]], pa.large_string()), total


#: ``pairs`` are the neighbours of rare words, word by word as ``pair_sizes`` says; once all counts of
#: a group are merged, they are sorted keys of word and neighbour.
_COUNTS = "`group` bigint, words binary, sizes binary, contexts binary, counts binary, " \
          "pair_sizes binary, pairs binary, pair_counts binary"
_PAIR_NAMES = ["pair_sizes", "pairs", "pair_counts"]
_COUNT_NAMES = ["group", "words", "sizes", "contexts", "counts", *_PAIR_NAMES]


def _count_words(frequent, groups):
    """Per group of words: in which contexts each occurs, and how often."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _text_groups(batches):
            codes, _, words = text_tokens(_column(table, "text"))
            place, before, after = _contexts(codes, words, frequent)
            keys, times = np.unique(codes * (len(frequent) + 1) + place[before], return_counts=True)
            word, context = np.divmod(keys, len(frequent) + 1)
            hashes = _hashes(words)
            pairs = _rare_pairs(codes, place, before, after, hashes)
            group = _groups_of(hashes, groups)
            own, own_pairs = (_by_group(group[w], groups) for w in (word, pairs[0]))
            yield _batch([_counted(g, words, word[own[g]], context[own[g]], times[own[g]],
                                   *[x[own_pairs[g]] for x in pairs])
                          for g in range(groups) if len(own[g])])
    return count


def _by_group(group: np.ndarray, groups: int) -> list[np.ndarray]:
    """Where the rows of each group are, in their order."""
    order = np.argsort(group, kind="stable")
    return np.split(order, np.searchsorted(group[order], np.arange(1, groups)))


def _rare_pairs(codes, place, before, after, hashes):
    """Rare words, their neighbours (see ``_pair_keys``), and how often they met, by word."""
    rare = place[codes] == 0
    behind, ahead = rare & (place[before] == 0), rare & (place[after] > 0)
    word = np.concatenate([codes[behind], codes[ahead]])
    neighbour = np.concatenate([hashes[before[behind]], place[after[ahead]].astype(np.uint64)])
    _, first, times = np.unique(_pair_keys(word, neighbour), return_index=True, return_counts=True)
    order = np.argsort(word[first], kind="stable")
    return word[first][order], neighbour[first][order], times[order]


def _counted(group, words, word, context, times, pair_word, neighbour, pair_times):
    distinct, sizes = np.unique(word, return_counts=True)
    pair_sizes = np.bincount(np.searchsorted(distinct, pair_word), minlength=len(distinct))
    return (group, _joined(words.take(pa.array(distinct))), sizes.astype(np.uint32).tobytes(),
            context.astype(np.uint16).tobytes(), times.astype(np.int64).tobytes(),
            pair_sizes.astype(np.uint32).tobytes(), _packed(neighbour), pair_times.astype(np.uint32).tobytes())


def _batch(rows) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(_COUNT_NAMES)
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0], pa.int64()), *[pa.array(c, pa.binary()) for c in columns[1:]]],
        _COUNT_NAMES)


def _merge_counts(table: pa.Table) -> pa.Table:
    """All counts of one group of words in one row."""
    words, sizes, contexts, times, pair_sizes, pairs, pair_times = [], [], [], [], [], [], []
    for row in table.to_pylist():
        words.append(_split(row["words"]))
        sizes.append(np.frombuffer(row["sizes"], np.uint32))
        contexts.append(np.frombuffer(row["contexts"], np.uint16))
        times.append(np.frombuffer(row["counts"], np.int64))
        pair_sizes.append(np.frombuffer(row["pair_sizes"], np.uint32))
        pairs.append(_unpacked(row["pairs"]))
        pair_times.append(np.frombuffer(row["pair_counts"], np.uint32))
    encoded = pa.concat_arrays(words).dictionary_encode()
    # Sorted words make a group's seating the same however the texts were dealt to tasks.
    order = pc.sort_indices(encoded.dictionary)
    rank = np.argsort(np.asarray(order))
    rank = rank[np.asarray(encoded.indices)]
    pairs = _pair_keys(np.repeat(rank, np.concatenate(pair_sizes)), np.concatenate(pairs))
    pairs, place = np.unique(pairs, return_inverse=True)
    pair_times = np.bincount(place, np.concatenate(pair_times), len(pairs))
    word = np.repeat(rank, np.concatenate(sizes))
    keys, place = np.unique(word << 16 | np.concatenate(contexts), return_inverse=True)
    times = np.bincount(place, np.concatenate(times), len(keys)).astype(np.int64)
    none = np.zeros(0, np.int64)
    merged = _counted(table.column("group")[0].as_py(), encoded.dictionary.take(order), keys >> 16,
                      keys & 0xFFFF, times, none, none, none)
    return pa.Table.from_batches([_batch([(*merged[:5], b"", pairs.tobytes(),
                                           pair_times.astype(np.uint32).tobytes())])])


class _Group:
    """The words of one group with their counts, as arrays."""

    def __init__(self, row: dict):
        self.words = _split(row["words"])
        self.word = np.repeat(np.arange(len(self.words)), np.frombuffer(row["sizes"], np.uint32))
        self.context = np.frombuffer(row["contexts"], np.uint16).astype(np.int64)
        self.count = np.frombuffer(row["counts"], np.int64)
        self.pairs = np.frombuffer(row.get("pairs", b""), np.uint64)
        self.pair_counts = np.frombuffer(row.get("pair_counts", b""), np.uint32)
        self.seed = row["group"]

    def met(self, word: np.ndarray, neighbour: np.ndarray) -> np.ndarray:
        """How often each rare word met the neighbour; a negative word is unknown and met none."""
        if not len(self.pairs):
            return np.zeros(len(word))
        wanted = _pair_keys(np.maximum(word, 0), neighbour)
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where((word >= 0) & (self.pairs[at] == wanted), self.pair_counts[at], 0)

    def spelled(self, spelling: Spelling) -> np.ndarray:
        """The chance to spell each word, held above zero for very long ones."""
        return np.maximum(10 ** spelling(self.words), 1e-300)

    def seat(self, seating: Seating):
        return seat_words(self.word, self.context, self.count, self.spelled(seating.spelling),
                          seating.given, self.seed)

    def chances(self, seating: Seating):
        """What a word gets in each context itself, and its probability at the parent."""
        tables, up, up_tables = (x / SEATINGS for x in self.seat(seating))
        totals = seating.totals
        return (self.count - totals.discount * tables) / (STRENGTH + totals.customers[self.context]), \
            totals.parent_chance(up, up_tables, self.spelled(seating.spelling))


# ---------------------------------------------------------------- learning

@dataclass(frozen=True)
class LanguageModel:
    """Counts of all words in groups, and what is the same for all of them."""

    counts: DataFrame
    groups: int
    frequent: pa.Array
    seating: Seating
    n_tokens: int
    n_words: int


def _summed(counts: DataFrame, look) -> dict[str, dict[int, int]]:
    """Sums over all groups of the (name, key, n) that ``look`` finds in each."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for name, keys, n in look(_Group(row)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(name, len(keys)), pa.array(keys, pa.int64()),
                         pa.array(n, pa.int64())], ["name", "key", "n"])

    out: dict[str, dict[int, int]] = {}
    for r in counts.drop(*_PAIR_NAMES).mapInArrow(each, "name string, key bigint, n bigint") \
            .groupBy("name", "key").agg(F.sum("n").alias("n")).collect():
        out.setdefault(r["name"], {})[r["key"]] = r["n"]
    return out


def _dense(sums, name, size):
    out = np.zeros(size, np.int64)
    for key, n in sums.get(name, {}).items():
        out[key] = n
    return out


def learn_language_model(texts: DataFrame) -> LanguageModel:
    """A model of all rows of ``texts(text)``; a null text is empty. Other columns are ignored.

    What reaches the driver is bounded by the number of contexts and of runs of three bytes.
    """
    frequent, total = _frequent_words(texts)
    groups = total // GROUP_TOKENS + 1
    counts = stored(texts.select("text").mapInArrow(_count_words(frequent, groups), _COUNTS)
                    .groupBy("group").applyInArrow(_merge_counts, _COUNTS), "word-counts")
    size = len(frequent) + 1

    def first_look(g: _Group):
        up = np.bincount(g.word, minlength=len(g.words))
        yield "customers", np.arange(size), np.bincount(g.context, g.count, size).astype(np.int64)
        yield "tables", np.arange(size), np.bincount(g.context, minlength=size)
        yield "seen", np.arange(2), np.bincount(np.minimum(g.count, 3), minlength=4)[1:3]
        yield "words", np.arange(3), np.concatenate(
            [[len(g.words)], np.bincount(np.minimum(up, 3), minlength=4)[1:3]])
        yield "runs", *spelling_runs(g.words, np.ones(len(g.words), np.int64))

    sums = _summed(counts, first_look)
    runs = sums.get("runs", {})
    order = sorted(runs)
    spelling = learn_spelling(np.array(order, np.int64), np.array([runs[r] for r in order], np.int64))
    once, twice = _dense(sums, "seen", 2)
    n_words, once_up, twice_up = _dense(sums, "words", 3).tolist()
    tables = _dense(sums, "tables", size)
    totals = Totals(_dense(sums, "customers", size), tables, int(tables.sum()), n_words,
                    _discount(once, twice), _discount(once_up, twice_up))
    for _ in range(SETTLING_ROUNDS):
        given, totals = totals, _settled(counts, Seating(totals, totals, spelling))
    return LanguageModel(counts, groups, frequent, Seating(given, totals, spelling), int(totals.customers.sum()),
                         n_words)


def _settled(counts: DataFrame, seating: Seating) -> Totals:
    """The totals, averaged over seatings, after all words were seated from the given ones."""
    size = len(seating.given.tables)

    def look(g: _Group):
        tables, up, up_tables = g.seat(seating)
        yield "tables", np.arange(size), np.bincount(g.context, tables, size).astype(np.int64)
        yield "parent", np.arange(2), np.array([up.sum(), up_tables.sum()])
        yield "spelled", np.arange(1), np.array([g.spelled(seating.spelling).sum() * PARTS], np.int64)

    sums = _summed(counts, look)
    return replace(seating.given, tables=_dense(sums, "tables", size) / SEATINGS,
                   parent_customers=_dense(sums, "parent", 2)[0] / SEATINGS,
                   parent_tables=_dense(sums, "parent", 2)[1] / SEATINGS,
                   spelled=min(_dense(sums, "spelled", 1)[0] / PARTS, 0.999999))


# ---------------------------------------------------------------- scoring

def _frequent_table(model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Log10 probability of each frequent word after each context, and their training counts."""
    frequent, seating = model.frequent, model.seating
    size = len(frequent) + 1

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                g = _Group(row)
                place = np.asarray(pc.fill_null(pc.index_in(g.words, frequent), -1))
                if (place < 0).all():
                    continue
                own, parent = g.chances(seating)
                known = np.flatnonzero(place >= 0)
                chance = seating.totals.back_off * parent[known, None]
                rows = np.flatnonzero(place[g.word] >= 0)
                chance[np.searchsorted(known, g.word[rows]), g.context[rows]] += own[rows]
                count = np.bincount(g.word, g.count, len(g.words))[known]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(place[known], pa.int64()), pa.array(count.astype(np.int64)),
                     pa.array(list(np.log10(chance)), pa.list_(pa.float64()))], ["place", "n", "costs"])

    costs, counts = np.zeros((size, len(frequent))), np.zeros(len(frequent), np.int64)
    costs[:] = seating.spelling(frequent)  # holds only where nothing was learned
    for r in model.counts.drop(*_PAIR_NAMES).mapInArrow(each, "place bigint, n bigint, costs array<double>").collect():
        costs[:, r["place"]], counts[r["place"]] = r["costs"], r["n"]
    return costs, counts


#: Sums of some texts of a task's ``texts``; those of all of them also name the documents.
_SUMS = "texts bigint, text array<bigint>, n_known array<bigint>, base array<double>, " \
        "score array<double>, doc_id array<bigint>, learned array<boolean>, n_tokens array<bigint>"
_FOUND = "`group` bigint, words binary, sizes binary, contexts binary, places binary, " \
         "befores binary, afters binary, " + _SUMS
_SCORED = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base double, score double"


def _names(schema: str) -> list[str]:
    return [field.split()[0].strip("`") for field in schema.split(", ")]


def _score_frequent(frequent, groups, costs, counts):
    """Scores frequent words and sends all others to their groups.

    Per group of words a row says in which texts, after which contexts or rare words, and
    before which frequent words each word stands. One row for each of a task's runs of texts also holds the sums so far.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for turn, table in enumerate(_text_groups(batches)):
            n = table.num_rows
            codes, text, words = text_tokens(_column(table, "text"))
            place, before, after = _contexts(codes, words, frequent)
            context, hashes = place[before], _hashes(words)
            here = place[codes] > 0
            word = place[codes[here]] - 1
            sums = [np.bincount(text, minlength=n), np.bincount(text[here], counts[word] > 0, n),
                    np.bincount(text[here], np.log10(counts[word] + 0.5), n),
                    np.bincount(text[here], costs[context[here], word], n)]
            group = _groups_of(hashes, groups)
            order = np.flatnonzero(~here)
            order = order[np.lexsort((codes[order], group[codes[order]]))]
            codes, text, context, before, after = (x[order] for x in (codes, text, context, before, after))
            borders = np.searchsorted(group[codes], np.arange(groups + 1))
            sums = [pa.array(np.arange(n)), pa.array(sums[1].astype(np.int64)), pa.array(sums[2]),
                    pa.array(sums[3]), _column(table, "doc_id"), _column(table, "learned"),
                    pa.array(sums[0])]
            for g in range(groups):
                own = slice(borders[g], borders[g + 1])
                distinct, sizes = np.unique(codes[own], return_counts=True)
                if not len(sizes) and g != turn % groups:
                    continue
                blobs = (_joined(words.take(pa.array(distinct))), sizes.astype(np.uint32).tobytes(),
                         context[own].astype(np.uint16).tobytes(), text[own].astype(np.uint16).tobytes(),
                         _packed(hashes[before[own][context[own] == 0]]),
                         place[after[own]].astype(np.uint16).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([g], pa.int64()), *[pa.array([x], pa.binary()) for x in blobs],
                     pa.array([task + turn], pa.int64()),
                     *[_one_list(x if g == turn % groups else x.slice(0, 0)) for x in sums]],
                    _names(_FOUND))
    return score


def _one_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _score_others(seating: Seating, costs: np.ndarray):
    """Scores one group of words wherever they stand, and what they change as contexts.

    ``costs`` are those of the frequent words after any rare one.
    """
    usual = np.concatenate([[1.0], 10 ** costs])

    def score(counts: pa.Table, found: pa.Table) -> pa.Table:
        known = _Group(counts.to_pylist()[0]) if counts.num_rows else _Group(
            {"words": b"", "sizes": np.uint32(1).tobytes(), "contexts": bytes(2), "counts": bytes(8),
             "pairs": b"", "pair_counts": b"", "group": 0})
        own, parent = known.chances(seating)
        count = np.bincount(known.word, known.count, len(known.words))
        keys = known.word << 16 | known.context
        totals = seating.totals
        # All unknown words are one outcome: a new table that spells none of the known ones.
        unseen = totals.parent_new_table / (STRENGTH + totals.parent_customers) * (1 - totals.spelled)
        out = []
        for i in range(found.num_rows):
            row = {c: found.column(c)[i] for c in found.column_names}
            if len(row["text"].values):
                out.append(found.slice(i, 1).select(_names(_SUMS)))
            sizes = np.frombuffer(row["sizes"].as_py(), np.uint32)
            if not len(sizes):
                continue
            words = _split(row["words"].as_py())
            place = np.asarray(pc.fill_null(pc.index_in(words, known.words), -1)).astype(np.int64)
            times = np.repeat(np.where(place < 0, 0, count[place]), sizes)
            context = np.frombuffer(row["contexts"].as_py(), np.uint16).astype(np.int64)
            word = np.repeat(place, sizes)
            wanted = word << 16 | context
            at = np.searchsorted(keys[:-1], wanted)
            chance = np.repeat(np.where(place < 0, unseen, parent[place]), sizes) * totals.back_off[context] \
                + np.where(keys[at] == wanted, own[at], 0)
            rare = np.flatnonzero(context == 0)
            chance[rare] += known.met(word[rare], _unpacked(row["befores"].as_py())) / RARE_STRENGTH
            # As a context, a word weighs its customers against the shared context's chances.
            after = np.frombuffer(row["afters"].as_py(), np.uint16)
            met = np.where(after > 0, known.met(word, after), 0)
            cost = np.log10(chance) - np.log10(1 + times / RARE_STRENGTH) \
                + np.log10(1 + met / (RARE_STRENGTH * usual[after]))
            here, text = np.unique(np.frombuffer(row["places"].as_py(), np.uint16), return_inverse=True)
            sums = (here.astype(np.int64), np.bincount(text, times > 0).astype(np.int64),
                    np.bincount(text, np.log10(times + 0.5)), np.bincount(text, cost))
            out.append(pa.table([
                pa.array([row["texts"].as_py()]), *[_one_list(pa.array(x)) for x in sums],
                *[_one_list(pa.array([], t)) for t in (pa.int64(), pa.bool_(), pa.int64())]],
                _names(_SUMS)))
        return pa.concat_tables(out) if out else found.slice(0, 0).select(_names(_SUMS))
    return score


def _add_up(sums: pa.Table) -> pa.Table:
    """One row for each text of a run of texts, from the sums of all groups of words."""
    text, n_known, base, score = (np.concatenate([x.values for x in sums.column(c)])
                                  for c in ("text", "n_known", "base", "score"))
    doc_id, learned, n_tokens = (pa.concat_arrays([x.values for x in sums.column(c)])
                                 for c in ("doc_id", "learned", "n_tokens"))
    return pa.table([doc_id, pc.invert(learned), n_tokens,
                     pa.array(np.bincount(text, n_known).astype(np.int64)),
                     pa.array(np.bincount(text, base)), pa.array(np.bincount(text, score))],
                    _names(_SCORED))


def score_texts(docs: DataFrame, learned: Column) -> DataFrame:
    """Log10 probabilities of all rows of ``docs(doc_id, text)`` under a model of those ``learned``.

    Gives doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score. Words
    are what lies between ASCII white space, with A-Z in lower case, and each text has an
    end, which counts as a token. ``n_known`` tokens also occur in the learned texts,
    which have ``train_tokens``. ``base_score`` takes words as independent, each as likely
    as its count there plus one half suggests; ``score`` is the model's. In both, all words
    that were never learned are one outcome beside the known ones.

    A null text is empty. A null ``learned`` counts as false. Repeated rows are rows of
    their own. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text", F.coalesce(learned, F.lit(False)).alias("learned"))
    model = learn_language_model(docs.where("learned"))
    costs, counts = _frequent_table(model)
    found = docs.withColumn("doc_id", F.col("doc_id").cast("bigint")).mapInArrow(
        _score_frequent(model.frequent, model.groups, costs, counts), _FOUND)
    scored = model.counts.groupBy("group").cogroup(found.groupBy("group")).applyInArrow(
        _score_others(model.seating, costs[0]), _SUMS).groupBy("texts").applyInArrow(_add_up, _SCORED)
    total, words = model.n_tokens, model.n_words
    base = F.col("base") - F.col("n_tokens") * F.log10(F.lit(total + 0.5 * (words + 1)))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known",
                         F.lit(total).cast("bigint").alias("train_tokens"), base.alias("base_score"),
                         "score")
