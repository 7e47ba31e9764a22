"""Scores texts with a context-tree weighting model over bytes, beside a word-frequency baseline.

A byte is eight binary decisions, each with a context tree of its own over the bytes before
it.  Every node holds a Krichevsky-Trofimov estimate from its counts, and context-tree
weighting mixes the estimates of all depths by how well each has coded the training texts.

The counts are those of byte sequences of DEPTH + 1 bytes, gathered from all training texts.
The trees below each last byte are independent and are weighted side by side.  The model
grows with the variety of short byte sequences, not with the number of texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstack.llm.text import Words, as_long, blocks

DEPTH = 5
LEAST_SEEN = 2  # a context seen less often predicts nearly as the shorter one does, and such contexts are many
END = b"\n"
SHARD_BYTES = 2_000_000
BUCKET_WORDS = 1_000_000
END_WORD = np.uint64(0x5BD1E995)
_SLOT_BITS = 22


def _stream(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The byte sequence that ends at each byte of the texts, and where each text begins.

    A text is its words, A-Z lower-cased, with single blanks between them and an end after them.
    """
    each = [END * DEPTH + b" ".join((t or b"").lower().split()) + END for t in texts]
    data = np.frombuffer(b"".join(each), dtype=np.uint8).astype(np.uint64)
    gram = data[DEPTH:].copy()
    for k in range(1, DEPTH + 1):
        gram |= data[DEPTH - k : len(data) - k] << np.uint64(8 * k)
    size = np.array([len(x) for x in each], dtype=np.int64)
    start = np.append(0, np.cumsum(size))
    real = np.ones(len(gram), dtype=bool)
    for a in start[1:-1]:
        real[a - DEPTH : a] = False  # the padding before the next text
    return gram[real], np.append(0, np.cumsum(size - DEPTH))


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, times = np.empty(0, np.uint64), np.empty(0, np.int64)
    for batch in blocks(batches):
        new, n = np.unique(_stream(batch.column("text").to_pylist())[0], return_counts=True)
        both, back = np.unique(np.concatenate([held, new]), return_inverse=True)
        held, times = both, np.bincount(back, np.concatenate([times, n])).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(as_long(held)), pa.array(times)], names=["gram", "times"])


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after a shift by eight; exact to about 1e-12 for x > 0."""
    shift = sum(np.log(x + k) for k in range(8))
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - shift


def _block_probability(n0: np.ndarray, n1: np.ndarray) -> np.ndarray:
    """Logarithm of what a Krichevsky-Trofimov estimator gives any order of n0 zeros and n1 ones."""
    return _log_gamma(n0 + 0.5) + _log_gamma(n1 + 0.5) - np.log(np.pi) - _log_gamma(n0 + n1 + 1.0)


def _nodes(gram: np.ndarray, times: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes at one depth, as (context, bits so far), with their zeros and ones."""
    mask, byte = np.uint64((1 << 8 * depth) - 1), gram & np.uint64(255)
    context = (gram >> np.uint64(8) & mask) << np.uint64(8)
    keys, ones = [], []
    for bit in range(8):
        keys.append(context | np.uint64(1 << bit) | byte >> np.uint64(8 - bit))
        ones.append(byte >> np.uint64(7 - bit) & np.uint64(1))
    held, back = np.unique(np.concatenate(keys), return_inverse=True)
    one, n = np.concatenate(ones).astype(np.float64), np.tile(times, 8).astype(np.float64)
    return held, np.bincount(back, n * (1 - one)), np.bincount(back, n * one)


def _subtree(table: pa.Table) -> pa.Table:
    """Weights all trees below one last byte.

    ``odds``: the logarithmic odds of a one at a node, from the mixture of depth 1 to its own, for
    contexts that aren't known any deeper.
    """
    gram, times = table.column("gram").to_numpy().view(np.uint64), table.column("times").to_numpy()
    levels = [_nodes(gram, times, d) for d in range(1, DEPTH + 1)]
    up = [np.searchsorted(a[0], b[0] & np.uint64((1 << 8 * d + 8) - 1)) for d, (a, b) in enumerate(zip(levels, levels[1:]), 1)]
    weighted, own = [np.empty(0)] * DEPTH, [np.ones(0)] * DEPTH
    for d in range(DEPTH - 1, -1, -1):
        alone = _block_probability(*levels[d][1:])
        if d == DEPTH - 1:
            weighted[d], own[d] = alone, np.ones(len(alone))
        else:
            below = np.bincount(up[d], weighted[d + 1], len(alone))
            weighted[d] = np.logaddexp(alone, below) - np.log(2)
            own[d] = np.exp(alone - np.log(2) - weighted[d])
    out, mixed, rest = [], np.zeros(1), np.ones(1)
    for d, (key, n0, n1) in enumerate(levels):
        above = up[d - 1] if d else np.zeros(len(key), dtype=np.int64)
        mixed = mixed[above] + rest[above] * own[d] * (n1 + 0.5) / (n0 + n1 + 1)
        rest = rest[above] * (1 - own[d])
        one = mixed + rest / 2
        held = (n0 + n1 >= LEAST_SEEN) | (d == 0)
        out.append((key[held] | np.uint64(d + 1 << 56), np.log(one / (1 - one))[held].astype(np.float32)))
    key, n0, n1 = levels[0]
    top = np.stack([(key & np.uint64(255)).astype(np.float64), n0, n1, weighted[0]])
    return pa.table({"key": [np.concatenate([x for x, _ in out]).tobytes()], "odds": [np.concatenate([x for _, x in out]).tobytes()], "top": [top.tobytes()]})


class Model:
    """A trained model: the logarithmic odds of a one at every known node, in ascending order of nodes."""

    def __init__(self, key: np.ndarray, odds: np.ndarray):
        order = np.argsort(key)
        self.key, self.odds = key[order], odds[order]

    def __getstate__(self) -> tuple[bytes, bytes]:
        # Neighbouring nodes differ little, so their differences take a fifth of the space.
        return zstandard.compress(np.diff(self.key, prepend=np.uint64(0)).tobytes()), self.odds.tobytes()

    def __setstate__(self, state: tuple[bytes, bytes]) -> None:
        self.key = np.cumsum(np.frombuffer(zstandard.decompress(state[0]), dtype=np.uint64), dtype=np.uint64)
        self.odds = np.frombuffer(state[1], dtype=np.float16)

    def sequences(self) -> np.ndarray:
        """The byte sequences of full length that it has seen, and those that differ in their last bit."""
        deep = self.key[np.searchsorted(self.key, np.uint64(DEPTH << 56)) :] & np.uint64((1 << 56) - 1)
        leaf = deep[deep & np.uint64(128) > 0]
        first = leaf & ~np.uint64(255) | (leaf & np.uint64(127)) << np.uint64(1)
        return np.concatenate([first, first | np.uint64(1)])

    def log10(self, gram: np.ndarray) -> np.ndarray:
        """Logarithm of each sequence's last byte's probability after the bytes before it."""
        out, byte = np.zeros(len(gram)), gram & np.uint64(255)
        for bit in range(8):
            node = np.uint64(1 << bit) | byte >> np.uint64(8 - bit)
            odds, left = np.zeros(len(gram)), np.arange(len(gram))
            for d in range(DEPTH, -1, -1):
                key = (gram[left] >> np.uint64(8) & np.uint64((1 << 8 * d) - 1)) << np.uint64(8) | node[left] | np.uint64(d << 56)
                at = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
                hit = self.key[at] == key
                odds[left[hit]] = self.odds[at[hit]]
                left = left[~hit]
            one = byte >> np.uint64(7 - bit) & np.uint64(1)
            out -= np.logaddexp(0, np.where(one > 0, -odds, odds))
        return out / np.log(10)


def train(texts: DataFrame) -> Model:
    """The model of all texts in the column ``text`` (binary)."""
    grams = texts.select("text").mapInArrow(_grams, "gram long, times long").groupBy("gram").agg(F.sum("times").alias("times"))
    last = F.shiftright("gram", 8).bitwiseAND(255).alias("last")
    rows = grams.select(last, "gram", "times").groupBy("last").applyInArrow(_subtree, "key binary, odds binary, top binary")
    # One tree at a time, since the driver needs no more of them than their packed nodes.
    held = [(np.frombuffer(r.key, dtype=np.uint64), np.frombuffer(r.odds, dtype=np.float32), np.frombuffer(r.top).reshape(4, -1)) for r in rows.toLocalIterator()]
    node, n0, n1, below = np.concatenate([np.empty((4, 0)), *(top for _, _, top in held)], axis=1)
    n0, n1, below = (np.bincount(node.astype(np.int64), x, 256) for x in (n0, n1, below))
    alone = _block_probability(n0, n1)
    own = np.exp(alone - np.logaddexp(alone, below))
    ones, zeros = own * (n1 + 0.5) / (n0 + n1 + 1), own * (n0 + 0.5) / (n0 + n1 + 1)

    def final(key: np.ndarray, odds: np.ndarray) -> np.ndarray:
        at = (key & np.uint64(255)).astype(np.int64)
        return np.log((ones[at] + (1 - own[at]) / (1 + np.exp(-odds))) / (zeros[at] + (1 - own[at]) / (1 + np.exp(odds)))).astype(np.float16)

    roots = np.arange(1, 256, dtype=np.uint64)
    keys, odds = [roots], [final(roots, np.zeros(255))]
    while held:
        key, own_odds, _ = held.pop()
        keys.append(key)
        odds.append(final(key, own_odds))
    return Model(np.concatenate(keys), np.concatenate(odds))


def _slot(gram: np.ndarray) -> np.ndarray:
    return (gram * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


class Scorer:
    """A model with the probabilities of most sequences it has seen at hand.  A worker process unpacks it once."""

    def __init__(self, model: Model):
        seen = model.sequences()
        values = (model.log10(seen[k : k + 200_000]).astype(np.float32) for k in range(0, len(seen), 200_000))
        self.model, self.value = model, np.concatenate([np.empty(0, np.float32), *values])

    def __getstate__(self) -> tuple[Model, np.ndarray]:
        return self.model, self.value

    def __setstate__(self, state: tuple[Model, np.ndarray]) -> None:
        self.model, value = state
        seen = self.model.sequences()
        self.slot_gram, self.slot_value = np.zeros(1 << _SLOT_BITS, np.uint64), np.zeros(1 << _SLOT_BITS, np.float32)
        self.slot_gram[_slot(seen)], self.slot_value[_slot(seen)] = seen, value

    def log10(self, gram: np.ndarray) -> np.ndarray:
        """Most sequences have a slot of their own; the others are evaluated, each once."""
        at = _slot(gram)
        score, other = self.slot_value[at].astype(np.float64), np.flatnonzero(self.slot_gram[at] != gram)
        held, back = np.unique(gram[other], return_inverse=True)
        score[other] = self.model.log10(held)[back]
        return score


def _offered(buckets: int) -> Callable:
    """Each word of a block once, with how often its training texts hold it."""

    def run(table: pa.Table) -> pa.Table:
        words = Words(table.column("text").combine_chunks(), lower=True)
        learned = ~table.column("held_out").to_numpy(zero_copy_only=False)
        held, back = np.unique(np.append(words.hashes, END_WORD), return_inverse=True)
        times = np.bincount(back, np.append(np.repeat(learned, np.diff(words.starts)), learned.sum()), len(held)).astype(np.int64)
        bucket = (held % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        parts = [(b, order[x:y]) for b, (x, y) in enumerate(zip(cuts[:-1], cuts[1:])) if y > x]
        return pa.table({"bucket": pa.array([b for b, _ in parts], pa.int64()), "block": pa.array([table.column("block")[0].as_py()] * len(parts), pa.int64()), "word": pa.array([held[o].tobytes() for _, o in parts], pa.binary()), "times": pa.array([times[o].tobytes() for _, o in parts], pa.binary())})

    return run


def _counted(table: pa.Table) -> pa.Table:
    """The words of one bucket with their counts over all blocks, for each block that has them."""
    word = [np.frombuffer(x, dtype=np.uint64) for x in table.column("word").to_pylist()]
    times = np.frombuffer(b"".join(table.column("times").to_pylist()), dtype=np.int64)
    held, back = np.unique(np.concatenate(word), return_inverse=True)
    total = np.bincount(back, times).astype(np.int64)
    each = np.split(total[back], np.cumsum([len(w) for w in word])[:-1])
    rest = [0] * (len(word) - 1)
    return pa.table({"block": table.column("block"), "word": table.column("word"), "times": pa.array([x.tobytes() for x in each], pa.binary()), "known": pa.array([int((total > 0).sum()), *rest], pa.int64()), "tokens": pa.array([int(total.sum()), *rest], pa.int64())})


def _scored(shared) -> Callable:
    def run(table: pa.Table, counts: pa.Table) -> pa.Table:
        texts = table.column("text").combine_chunks()
        join = lambda name, kind: np.frombuffer(b"".join(counts.column(name).to_pylist()), dtype=kind)
        word, times = join("word", np.uint64), join("times", np.int64)
        order = np.argsort(word)
        word, times = word[order], times[order]
        words = Words(texts, lower=True)
        c, end = times[np.searchsorted(word, words.hashes)], times[np.searchsorted(word, END_WORD)]
        sums = lambda x: np.diff(np.append(0, np.cumsum(x))[words.starts])
        gram, starts = _stream(texts.to_pylist())
        score = shared.value.log10(gram)
        return pa.table({
            "doc_id": table.column("doc_id"), "held_out": table.column("held_out"),
            "n_tokens": np.diff(words.starts) + 1, "n_known": sums(c > 0) + int(end > 0),
            "n_bytes": np.diff(starts), "counts_score": sums(np.log10(c + 1.0)) + np.log10(end + 1.0),
            "score": np.add.reduceat(score, starts[:-1]),
        })

    return run


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores every text, learning from those where ``held_out`` is false.

    ``docs`` has doc_id and text (null: empty).  A text's tokens are its words, A-Z
    lower-cased, and one end.  Returns doc_id, held_out, n_tokens, n_known (tokens that
    training texts hold), train_tokens, base_score (log10 probability under word frequencies
    plus one), score (log10 probability under the byte model) and bits_per_byte.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    shared = docs.sparkSession.sparkContext.broadcast(Scorer(train(docs.where("not held_out"))))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 + size // SHARD_BYTES)).alias("block")
    # The texts are shuffled once, for their words' counts and for their scores.
    texts = docs.select(block, "doc_id", "text", "held_out")
    offered = texts.groupBy("block").applyInArrow(_offered(1 + size // (40 * BUCKET_WORDS)), "bucket long, block long, word binary, times binary")
    counted = offered.groupBy("bucket").applyInArrow(_counted, "block long, word binary, times binary, known long, tokens long")
    out = "doc_id long, held_out boolean, n_tokens long, n_known long, n_bytes long, counts_score double, score double"
    scored = texts.groupBy("block").cogroup(counted.select("block", "word", "times").groupBy("block")).applyInArrow(_scored(shared), out)
    total = counted.agg(F.sum("known").alias("known"), F.sum("tokens").alias("train_tokens"))
    return scored.join(F.broadcast(total)).select(  # one row
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens",
        (F.col("counts_score") - F.col("n_tokens") * F.log10(F.col("train_tokens") + F.col("known") + 1)).alias("base_score"),
        "score", (-F.col("score") / F.lit(np.log10(2).item()) / F.col("n_bytes")).alias("bits_per_byte"),
    )
