"""Score texts with a log-bilinear language model over words in classes.

The tokens of a text are its words, A-Z in lower case, and one end.  Every word that occurs ``LEAST`` times has vectors of its own,
so the vocabulary grows with the corpus.  Rarer words share vectors by their last two bytes; among those that share, a word's
probability follows its count, and unseen words share half a count.  Words with their own or shared vectors and the end are symbols.

Symbols of like frequency form a class.  The two symbols before a token make a context vector; a softmax over all classes and one
over the symbols in the class give the token's probability, so all probabilities are normalised.  Both are trained by
noise-contrastive estimation, the second with other tokens of the class as noise: in each round every partition learns from its own texts, and the mean of what they learned goes
into the next round.

The vectors go to every task, so memory grows with the vocabulary: about 150 bytes a word.  Rarer words meet their counts in a join.

Texts of any length are learned and scored whole.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmfold.llm.batches import with_text_columns
from filmfold.llm.tables import saved
from filmfold.llm.wordhash import U64, TextChunk, chunks, mix

SHAPES = 32
LEAST = 5
NOISE = 32  # classes drawn against those of a step's tokens
PEERS = 32  # tokens of like class that are each other's noise
WIDTH = 16
STEP = 4096
ROUNDS = 3
BLOCK = 1 << 13
RATE = 0.1
WARM = 50  # steps until a learner moves at the full rate; its first ones would undo more than they teach
PASSES = 1  # over every text; more of them suit a corpus of a few million words
AREA = 1 << 18  # products of a softmax at a time, so that they stay in the processor's cache
TOGETHER = 64  # tasks whose changes to a block are added up at once
LOG2_E = np.float32(np.log2(np.e))
END_WORD = np.int64(0x1E0D_0F7E_57)


def _words(chunk: TextChunk) -> np.ndarray:
    return chunk.words().view(np.int64)


def _shapes(chunk: TextChunk) -> np.ndarray:
    """The shared vectors of each word, from its last two bytes."""
    fold = np.arange(256, dtype=U64)
    fold[65:91] += U64(32)
    last = fold[chunk.data[chunk.ends - 1]]
    before = np.where(chunk.ends - chunk.starts > 1, fold[chunk.data[np.maximum(chunk.ends - 2, 0)]], U64(0))
    return (mix(last << U64(8) | before) % U64(SHAPES)).astype(np.int64)


def word_counts(docs: DataFrame, text: str) -> DataFrame:
    """``word, shape, n`` over all whole texts; words are hashes, and the end counts once for each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, shapes = [np.full(batch.num_rows, END_WORD)], [np.full(batch.num_rows, SHAPES)]
            for chunk in chunks(batch.column(0)):
                words.append(_words(chunk))
                shapes.append(_shapes(chunk))
            own, first, n = np.unique(np.concatenate(words), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(own), pa.array(np.concatenate(shapes)[first].astype(np.int32)), pa.array(n.astype(np.int64))],
                names=["word", "shape", "n"],
            )

    counted = docs.select(text).mapInArrow(run, "word bigint, shape int, n bigint")
    return counted.groupBy("word").agg(F.first("shape").alias("shape"), F.sum("n").alias("n"))


@dataclass(frozen=True)
class Vocabulary:
    """Words with their own vectors in order of hash, with counts and symbols, and totals.

    Symbols are numbered by class: these words from the most frequent on, the shared ones and the end.
    """

    words: np.ndarray
    n: np.ndarray
    symbol: np.ndarray
    tokens: int
    size: int
    room: np.ndarray  # per shared symbol, what the words in it divide by
    share: np.ndarray  # of each symbol among all tokens
    first: np.ndarray  # symbol of each class, and the number of symbols at the end

    @property
    def end(self) -> int:
        return len(self.share) - 1

    def look_up(self, words: np.ndarray, shapes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (-1 for rarer words) and symbol of each word."""
        shared = self.end - SHAPES + shapes
        if not len(self.words):
            return np.full(len(words), -1), shared
        order = np.argsort(words)  # neighbours are found close to each other
        at = np.empty(len(words), np.int64)
        at[order] = np.minimum(np.searchsorted(self.words, words[order]), len(self.words) - 1)
        held = self.words[at] == words
        return np.where(held, self.n[at], -1), np.where(held, self.symbol[at], shared)

    @cached_property
    def class_of(self) -> np.ndarray:
        """The class of each symbol."""
        return np.repeat(np.arange(len(self.first) - 1, dtype=np.int32), np.diff(self.first))


def read_vocabulary(counts: DataFrame, least: int = LEAST) -> Vocabulary:
    """The vocabulary in which all words that occur ``least`` times have their own vectors."""
    own = (F.col("n") >= least) | (F.col("word") == int(END_WORD))
    rows = counts.filter(own).select("word", "n").toArrow().sort_by("word")
    words, n = rows["word"].to_numpy(), rows["n"].to_numpy()
    order = np.lexsort((words, -n))
    order = order[words[order] != END_WORD]
    symbol = np.full(len(words), len(order) + SHAPES, np.int32)
    symbol[order] = np.arange(len(order))
    total, room, size = np.zeros(SHAPES), np.full(SHAPES, 0.5), len(words)
    for shape, held, kinds in counts.filter(~own).groupBy("shape").agg(F.sum("n"), F.count(F.lit(1))).collect():
        total[shape], room[shape], size = held, held + 0.5 * (kinds + 1), size + kinds
    mass = np.concatenate((n[order], total, n[words == END_WORD] if len(words) else [0])) + 0.5
    # Classes of equal sums of square roots: small ones for frequent words, so that a token's softmax is short on average.
    root = np.cumsum(np.sqrt(n[order]))
    classes = np.ceil(2 * np.sqrt(len(order) / np.log(len(order) + 2)))
    cuts = np.flatnonzero(np.diff(np.floor(root / root[-1] * classes * (1 - 1e-9)), prepend=-1)) if len(order) else []
    first = np.concatenate((cuts, len(order) + np.arange(SHAPES + 2))).astype(np.int64)
    return Vocabulary(words, n, symbol, int(n.sum() + total.sum()), size, room, mass / mass.sum(), first)


def _sequence(chunk: TextChunk, symbols: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each of a chunk's tokens the symbol before the last, the last and its own, and where each text's begin."""
    starts = np.concatenate(([0], np.cumsum(chunk.n_words + 1)))
    now = np.full(starts[-1] + 2, end)
    now[2 + np.arange(len(symbols)) + chunk.text_of] = symbols
    older = now[:-2].copy()
    older[starts[:-1]] = end  # what the text before ended with is no context
    return older, now[1:-1], now[2:], starts


def first_rows(v: Vocabulary, seed: int = 5) -> np.ndarray:
    """Vectors and biases before training: of symbols as context, of symbols in their class, and of classes.

    With these, probabilities are those of single symbols.
    """
    symbols, held = len(v.share), np.add.reduceat(v.share, v.first[:-1])
    rows = np.zeros((2 * symbols + len(held), WIDTH + 1), np.float32)
    rows[:symbols, :WIDTH] = np.random.default_rng(seed).normal(0, 0.1, (symbols, WIDTH))
    rows[symbols : 2 * symbols, WIDTH] = np.log(v.share / np.repeat(held, np.diff(v.first)))
    rows[2 * symbols :, WIDTH] = np.log(held)
    return rows


def _contexts(rows: np.ndarray, older: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The sum of both vectors, the older one with its halves swapped, and a 1 for the bias."""
    out, before, half = rows.take(last, axis=0), rows.take(older, axis=0), WIDTH // 2
    out[:, :half] += before[:, half:WIDTH]
    out[:, half:WIDTH] += before[:, :half]
    out[:, WIDTH] = 1
    return out


def _true(odds: np.ndarray) -> np.ndarray:
    """The probability of log odds, written over them."""
    out = np.tanh(np.multiply(odds, np.float32(0.5), out=odds), out=odds)
    out += 1
    out *= np.float32(0.5)
    return out


class Learner:
    """Learns from one partition's texts, on its own copy of the rows."""

    def __init__(self, v: Vocabulary, rows: np.ndarray, seed: int) -> None:
        self.v, self.rows, self.draw = v, rows.copy(), np.random.default_rng(seed)
        self.squares = np.zeros(len(rows), np.float32)
        self.classes = v.class_of
        self.held = np.add.reduceat(v.share, v.first[:-1])
        self.sizes = np.diff(v.first)
        self.log_held = np.log(NOISE * self.held).astype(np.float32)
        self.log_within = np.log(v.share / self.held[self.classes]).astype(np.float32)
        self.steps = 0

    def _move(self, at: np.ndarray, slopes: np.ndarray) -> None:
        order = np.argsort(at.astype(np.int32))
        at = at.take(order)
        cuts = np.flatnonzero(np.diff(at, prepend=-1))
        at, slopes = at[cuts], np.add.reduceat(slopes.take(order, axis=0), cuts)
        squares = self.squares[at] + np.einsum("bw,bw->b", slopes, slopes) / (WIDTH + 1)
        self.squares[at] = squares
        slopes *= (RATE * min(1, self.steps / WARM) / np.sqrt(1 + squares))[:, None]
        self.rows[at] = self.rows.take(at, axis=0) - slopes

    def learn(self, older: np.ndarray, last: np.ndarray, own: np.ndarray) -> None:
        """Go over some tokens once, in steps of noise-contrastive estimation on random groups of ``PEERS`` tokens of like class."""
        order = self.draw.permutation(len(own))
        order = order[np.argsort(self.classes[own[order]], kind="stable")]
        whole = len(order) // PEERS * PEERS
        groups = self.draw.permutation(order[:whole].reshape(-1, PEERS))
        steps = [groups[i : i + STEP // PEERS] for i in range(0, len(groups), STEP // PEERS)]
        for at in [*steps, order[None, whole:]]:
            if at.size:
                self._step(older[at.ravel()], last[at.ravel()], own[at.ravel()], at.shape[1])

    def _step(self, older: np.ndarray, last: np.ndarray, own: np.ndarray, peers: int) -> None:
        rows, symbols = self.rows, len(self.v.share)
        self.steps += 1
        context, kind = _contexts(rows, older, last), self.classes[own]
        # Classes against classes drawn by frequency, the same for all tokens.
        noise = self.draw.choice(len(self.held), NOISE, p=self.held)
        true, false = rows.take(2 * symbols + kind, axis=0), rows[2 * symbols + noise]
        up = _true(np.einsum("bw,bw->b", context, true) - self.log_held[kind]) - 1
        down = _true(context @ false.T - self.log_held[noise])
        back = up[:, None] * true + down @ false
        self._move(np.concatenate((kind, noise)) + 2 * symbols, np.concatenate((up[:, None] * context, down.T @ context)))
        # Symbols against those of the group's other tokens of their class, which come by frequency too.
        kind = kind.reshape(-1, peers)
        some = np.flatnonzero((self.sizes[kind] > 1).any(axis=1))
        if len(some):
            kind, own, near = kind[some], own.reshape(-1, peers)[some], context.reshape(-1, peers, WIDTH + 1)[some]
            held = rows.take(symbols + own, axis=0)
            alike = (kind[:, :, None] == kind[:, None, :]).astype(np.float32)
            rivals = alike.sum(axis=2, keepdims=True) - 1
            alike *= (rivals > 0) & (self.sizes[kind] > 1)[:, :, None]
            odds = near @ held.transpose(0, 2, 1)
            odds -= np.log(np.maximum(rivals, 1)) + self.log_within[own][:, None, :]
            slope, place = _true(odds), np.arange(peers)
            slope[:, place, place] -= 1
            slope *= alike
            back.reshape(-1, peers, WIDTH + 1)[some] += slope @ held
            self._move(symbols + own.ravel(), (slope.transpose(0, 2, 1) @ near).reshape(-1, WIDTH + 1))
        back[:, WIDTH] = 0
        half = WIDTH // 2
        swapped = np.concatenate((back[:, half:WIDTH], back[:, :half], back[:, WIDTH:]), axis=1)
        self._move(np.concatenate((last, older)), np.concatenate((back, swapped)))


def _packed(change: np.ndarray) -> tuple[bytes, bytes]:
    """The largest value of each row, and all values as 127ths of it: half the size of the rows in half precision."""
    top = np.abs(change).max(axis=1).astype(np.float16)
    parts = np.rint(127 * change / np.maximum(top, np.float32(1e-7))[:, None])
    return top.tobytes(), np.clip(parts, -127, 127).astype(np.int8).tobytes()


def _summed(pieces: pa.Table) -> pa.Table:
    """What some tasks changed in a block, added up, and how many of them changed each row."""
    total, n = np.zeros((BLOCK, WIDTH + 1), np.float32), np.zeros(BLOCK, np.float32)
    for at, top, parts in zip(pieces["at"], pieces["top"], pieces["parts"], strict=True):
        at = np.frombuffer(at.as_buffer(), np.int16)
        scale = np.frombuffer(top.as_buffer(), np.float16).astype(np.float32) / 127
        total[at] += np.frombuffer(parts.as_buffer(), np.int8).reshape(-1, WIDTH + 1) * scale[:, None]
        n[at] += 1
    return pa.table({"block": pieces["block"][:1], "total": pa.array([total.tobytes()]), "n": pa.array([n.tobytes()])})


def _mean(sums: pa.Table) -> pa.Table:
    """The mean change of a block's rows."""
    added = lambda name: sum(np.frombuffer(x.as_buffer(), np.float32) for x in sums[name])
    change = added("total").reshape(BLOCK, -1) / np.maximum(added("n"), 1)[:, None]
    return pa.table({"block": sums["block"][:1], "change": pa.array([change.astype(np.float16).tobytes()], pa.binary())})


def train(docs: DataFrame, text: str, v: Vocabulary, passes: int = PASSES) -> np.ndarray:
    """The rows after ``ROUNDS`` rounds, which together read all texts; each task goes over its texts ``passes`` times."""
    spark, rows = docs.sparkSession, first_rows(v)
    part = F.pmod(F.xxhash64(text), F.lit(ROUNDS))
    for turn in range(ROUNDS):
        sent = spark.sparkContext.broadcast((v, rows))

        def run(batches: Iterator[pa.RecordBatch], sent=sent, turn=turn) -> Iterator[pa.RecordBatch]:
            v, rows = sent.value
            learner = None
            for batch in batches:
                for chunk in chunks(batch.column(0)):
                    learner = learner or Learner(v, rows, turn)
                    older, last, own, _ = _sequence(chunk, v.look_up(_words(chunk), _shapes(chunk))[1], v.end)
                    for _ in range(passes):
                        learner.learn(older, last, own)
            task = TaskContext.get().partitionId()
            moved = np.flatnonzero(learner.squares) if learner else np.empty(0, np.int64)
            for at in np.split(moved, np.flatnonzero(np.diff(moved // BLOCK)) + 1) if len(moved) else []:
                top, parts = _packed(learner.rows[at] - rows[at])
                yield pa.RecordBatch.from_pydict(
                    {"block": [int(at[0] // BLOCK)], "tasks": [task // TOGETHER], "at": [(at % BLOCK).astype(np.int16).tobytes()], "top": [top], "parts": [parts]}
                )

        texts = docs.filter(F.coalesce(part, F.lit(0)) == turn).select(text)
        learned = texts.mapInArrow(run, "block bigint, tasks bigint, at binary, top binary, parts binary")
        sums = learned.groupBy("block", "tasks").applyInArrow(_summed, "block bigint, total binary, n binary")
        for block, change in sums.groupBy("block").applyInArrow(_mean, "block bigint, change binary").toLocalIterator():
            here = rows[block * BLOCK : (block + 1) * BLOCK]
            here += np.frombuffer(change, np.float16).reshape(-1, WIDTH + 1)[: len(here)]
        sent.unpersist()
    return rows


def log_probabilities(v: Vocabulary, rows: np.ndarray, older: np.ndarray, last: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Log10 probability of each symbol after the two before it."""
    symbols, kind = len(v.share), v.class_of[own]
    order = np.argsort(kind, kind="stable")  # tokens of a class together
    kinds, own = kind[order], own[order]
    context = _contexts(rows, older[order], last[order])[:, :WIDTH]
    out = np.zeros(len(own))
    room = np.empty(max(AREA, len(v.first), int(np.diff(v.first).max())), np.float32)

    def add(start: int, stop: int, held: np.ndarray, true: np.ndarray) -> None:
        """The log2 of a softmax over ``held`` for some tokens; biases weigh the sum instead of entering every product."""
        vectors, weights = np.ascontiguousarray(held[:, :WIDTH].T) * LOG2_E, np.exp(held[:, WIDTH])
        step = max(1, AREA // len(held))
        for i in range(start, stop, step):
            some = slice(i, min(i + step, stop))
            n = some.stop - i
            score = np.matmul(context[some], vectors, out=room[: n * len(held)].reshape(n, -1))
            hit = score[np.arange(n), true[some]] + held[true[some], WIDTH] * LOG2_E
            out[some] += hit - np.log2(np.exp2(score, out=score) @ weights)

    add(0, len(own), rows[2 * symbols :], kinds)
    cuts, within = np.flatnonzero(np.diff(kinds, prepend=-1, append=-1)), own - v.first[kinds]
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        first, after = v.first[kinds[a]], v.first[kinds[a] + 1]
        if after - first > 1:
            add(a, b, rows[symbols + first : symbols + after], within)
    told = np.empty(len(own))
    told[order] = out * np.log10(2)
    return told


def score_texts(
    docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text", passes: int = PASSES
) -> DataFrame:
    """Per row ``key, held_out, n_tokens, n_known, train_tokens, base_score, score``, learned from the ``training`` rows.

    ``base_score`` is the log10 probability by single word counts, ``score`` that of the model.  A null text is only an end.
    Repeated rows are scored each on their own.
    """
    known = docs.filter(training)
    counts = saved(word_counts(known, text), "word-counts")
    vocabulary = read_vocabulary(counts)
    sent = docs.sparkSession.sparkContext.broadcast((vocabulary, train(known, text, vocabulary, passes)))
    end_n = int(vocabulary.n[vocabulary.words == END_WORD].sum())

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        vocabulary, learned = sent.value
        out: dict[str, list] = {k: [] for k in ("n_tokens", "n_head", "base_head", "model_head")}
        rare: list[np.ndarray] = []
        for chunk in chunks(texts):
            shapes = _shapes(chunk)
            n, symbols = vocabulary.look_up(_words(chunk), shapes)
            older, last, own, starts = _sequence(chunk, symbols, vocabulary.end)
            per_text = lambda x, of=chunk: np.bincount(of.text_of, x, minlength=of.n_texts)
            log_n = np.where(n >= 0, np.log10(np.maximum(n, 0) + 0.5), 0.0)
            within = np.where(n < 0, -np.log10(vocabulary.room[shapes]), 0.0)
            total = np.concatenate(([0.0], np.cumsum(log_probabilities(vocabulary, learned, older, last, own))))
            out["n_tokens"].append(chunk.n_words + 1)
            out["n_head"].append(per_text(n > 0).astype(np.int64) + (end_n > 0))
            out["base_head"].append(per_text(log_n) + np.log10(end_n + 0.5))
            out["model_head"].append(per_text(within) + total[starts[1:]] - total[starts[:-1]])
            words, ends = _words(chunk)[n < 0], np.cumsum(np.bincount(chunk.text_of[n < 0], minlength=chunk.n_texts))
            rare += np.split(words, ends[:-1])
        joined = {k: pa.array(np.concatenate(v) if v else []) for k, v in out.items()}
        kinds = {"n_tokens": pa.int64(), "n_head": pa.int64(), "base_head": pa.float64(), "model_head": pa.float64()}
        return {k: v.cast(kinds[k]) for k, v in joined.items()} | {"rare": pa.array(rare, pa.list_(pa.int64()))}

    rows = docs.select(
        F.col(key).alias("key"), (~training).alias("held_out"), F.monotonically_increasing_id().alias("row"), F.col(text).alias("text")
    )
    schema = "n_tokens bigint, n_head bigint, base_head double, model_head double, rare array<bigint>"
    scored = saved(with_text_columns(rows, "text", compute, schema), "text-scores")
    rare = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(counts.select("word", "n"), "word", "left")
        .groupBy("row")
        .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("log_rare"), F.count("n").alias("n_rare"))
    )
    v = vocabulary
    log_rare = F.coalesce("log_rare", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        F.col("key").alias(key),
        "held_out",
        "n_tokens",
        (F.col("n_head") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(v.tokens).cast("bigint").alias("train_tokens"),
        (F.col("base_head") + log_rare - F.col("n_tokens") * float(np.log10(v.tokens + 0.5 * (v.size + 1)))).alias("base_score"),
        (F.col("model_head") + log_rare).alias("score"),
    )
