"""Score texts with a hidden Markov language model learned from the corpus.

A text is a sequence of words closed by an end token.  Hidden states emit word
classes (hashes of the words, with a class of its own for the end), and a class emits
its words in proportion to their counts, so every word of the corpus has its own
probability while the states' parameters have a fixed size.  Baum-Welch learns the
states: each task runs forward-backward over its texts and returns expected counts,
Spark sums them, and the next round starts from the new parameters.  The scaled forward
recursion then gives the exact likelihood of each whole text.

Texts are stored in blocks: word numbers plus the block's own word list.  Word counts
are asked for once per block and word, not once per occurrence, which keeps the joins
with the corpus vocabulary small; the vocabulary itself is never sent to one machine.

A NULL text is empty and consists of its end token.  A row without ``doc_id`` is learnt
from and scored like any other, and repeated rows count as often as they occur.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tokens import text_slices
from starmart.session import run_dir

STATES = 8
CLASSES = 8192  # word classes; one more stands for the end token
ROUNDS = 6
END = b"\n"  # white space, so never a word
BLOCK_BYTES = 12_000_000
STRETCH = 100  # words per training sequence; scoring has no such limit
PRIOR = 2_000.0  # weight of the corpus-wide class shares in each state
_BLOCKS = (
    "block long, doc_ids array<long>, held_out array<boolean>, lengths array<long>, "
    "size long, tokens binary, words array<binary>, counts array<long>"
)


@dataclass
class Model:
    start: np.ndarray  # of a text, by state
    move: np.ndarray  # from state to state
    emit: np.ndarray  # class by state
    within: np.ndarray  # per class: counts of its words, plus one for each known word and one for unknown ones


def word_classes(words: list[bytes]) -> np.ndarray:
    return np.array([CLASSES if w == END else zlib.crc32(w) % CLASSES for w in words], np.int64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for a, b in text_slices(batch["text"], BLOCK_BYTES):
            part = batch.slice(a, b - a)
            numbers = defaultdict()
            numbers.default_factory = numbers.__len__
            texts = []
            for text in part["text"]:
                words = (text.as_py() or "").encode("utf-8", "surrogatepass").lower().split()
                words.append(END)
                texts.append(np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)))
            lengths = np.array([len(t) for t in texts])
            tokens = np.concatenate(texts)
            learnt = np.repeat(~part["held_out"].to_numpy(zero_copy_only=False).astype(bool), lengths)
            counts = np.bincount(tokens[learnt], minlength=len(numbers))
            row = {
                "block": [number],
                "doc_ids": [part["doc_id"].to_pylist()],
                "held_out": [part["held_out"].to_pylist()],
                "lengths": [lengths],
                "size": [len(tokens)],
                "tokens": [pa.compress(tokens.tobytes(), "zstd", asbytes=True)],
                "words": [list(numbers)],
                "counts": [counts],
            }
            types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.int64()]
            types += [pa.binary(), pa.list_(pa.binary()), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row.values(), types, strict=True)], list(row))
            number += 1


def _tokens(data: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, 4 * size, "zstd", asbytes=True), np.uint32)


def expected_counts(model: Model, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over equally long class sequences, one per row.

    Returns expected emissions (class by state), moves and starts after an end token.
    """
    rows, steps = classes.shape
    emitted = model.emit[classes.T]
    forward, scale = np.empty((steps, rows, STATES)), np.empty((steps, rows, 1))
    now = np.full((rows, STATES), 1 / STATES)
    for t in range(steps):
        now = (now @ model.move if t else now) * emitted[t]
        scale[t] = now.sum(axis=1, keepdims=True)
        now = forward[t] = now / scale[t]
    moves = np.zeros((STATES, STATES))
    after = np.ones((rows, STATES))
    for t in range(steps - 1, 0, -1):
        coming = emitted[t] * after / scale[t]
        moves += forward[t - 1].T @ coming
        forward[t] *= after
        after = coming @ model.move.T
    forward[0] *= after
    share = forward.reshape(-1, STATES)
    flat = classes.T.ravel()
    emissions = np.stack([np.bincount(flat, share[:, s], minlength=CLASSES + 1) for s in range(STATES)], axis=1)
    begins = forward[1:][classes.T[:-1] == CLASSES].sum(axis=0)
    return emissions, moves * model.move, begins


def _round(blocks: DataFrame, model: Model) -> np.ndarray:
    """One pass over all training texts; a row per class, then per state's moves, then the starts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((CLASSES + 1 + STATES + 1, STATES))
        for batch in batches:
            for row in range(batch.num_rows):
                tokens = _tokens(batch["tokens"][row].as_py(), batch["size"][row].as_py())
                held_out = np.array(batch["held_out"][row].as_py(), bool)
                learnt = np.repeat(~held_out, batch["lengths"][row].values.to_numpy())
                classes = word_classes(batch["words"][row].as_py())[tokens[learnt]]
                whole = len(classes) // STRETCH * STRETCH
                # the rest of a block that does not fill a stretch is a shorter sequence
                sequences = [*np.array_split(classes[:whole].reshape(-1, STRETCH), max(1, whole // 200_000)), classes[None, whole:]]
                for sequence in sequences:
                    if sequence.size:
                        total += np.vstack(expected_counts(model, sequence))
        used = np.flatnonzero(total.any(axis=1))
        columns = [pa.array(used, pa.int32()), *[pa.array(total[used, s]) for s in range(STATES)]]
        yield pa.RecordBatch.from_arrays(columns, ["line", *[f"s{s}" for s in range(STATES)]])

    schema = "line int, " + ", ".join(f"s{s} double" for s in range(STATES))
    counted = blocks.select("tokens", "size", "held_out", "lengths", "words").mapInArrow(count, schema)
    summed = counted.groupBy("line").agg(*[F.sum(f"s{s}").alias(f"s{s}") for s in range(STATES)]).toPandas()
    out = np.zeros((CLASSES + 1 + STATES + 1, STATES))
    out[summed["line"]] = summed.drop(columns="line")
    return out


def train(blocks: DataFrame, vocabulary: DataFrame, rounds: int = ROUNDS) -> Model:
    """Learn the model from the texts of ``blocks`` that are not held out."""
    of_class = F.when(F.col("word") == F.lit(END), CLASSES).otherwise(F.crc32("word") % CLASSES).alias("class")
    totals = vocabulary.groupBy(of_class).agg(F.sum(F.col("n") + 1).alias("n")).toPandas()
    within = np.ones(CLASSES + 1)
    within[totals["class"].astype(int)] += totals["n"].astype(float)
    shares = within / within.sum()
    # states start out as random variations of the whole corpus that rarely change
    emit = shares[:, None] * np.random.default_rng(7).uniform(0.5, 1.5, (CLASSES + 1, STATES))
    move = np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES)
    model = Model(np.full(STATES, 1 / STATES), move, emit / emit.sum(axis=0), within)
    for _ in range(rounds):
        counts = _round(blocks, model)
        emit = counts[: CLASSES + 1] + PRIOR * shares[:, None]
        move = counts[CLASSES + 1 : -1] + 1
        start = counts[-1] + 1
        model = Model(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0), within)
    return model


def log_likelihoods(model: Model, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Exact log10 probability of each class sequence, all sequences side by side."""
    order = np.argsort(-lengths, kind="stable")
    first, long = (np.cumsum(lengths) - lengths)[order], lengths[order]
    result, now = np.zeros(len(lengths)), np.tile(model.start, (len(lengths), 1))
    active = np.searchsorted(-long, -np.arange(long[0] if len(long) else 0), "left")
    for t, n in enumerate(active):
        now = (now[:n] @ model.move if t else now[:n]) * model.emit[classes[first[:n] + t]]
        scale = now.sum(axis=1)
        result[:n] += np.log10(scale)
        now /= scale[:, None]
    out = np.empty(len(lengths))
    out[order] = result
    return out


def score_documents(docs: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Learn from the rows of ``docs`` that are not ``held_out`` and score all of them.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that occur in
    training texts), ``train_tokens``, ``base_score`` (log10 probability under word
    counts with one added to each) and ``score`` (log10 probability under the model).
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "word-blocks")
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    rows.mapInArrow(_blocks, _BLOCKS).write.parquet(path)
    blocks = spark.read.schema(_BLOCKS).parquet(path)
    asked = blocks.select("block", F.posexplode(F.arrays_zip("words", "counts"))).select(
        "block", "pos", F.col("col.words").alias("word"), F.col("col.counts").alias("n")
    )
    vocabulary = asked.where("n > 0").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    size = vocabulary.agg(F.count("*").alias("types"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
    model = train(blocks, vocabulary, rounds)
    answers = asked.select("block", "pos", "word").join(vocabulary, "word", "left").select("block", "pos", F.coalesce("n", F.lit(0)).alias("n"))

    def score(block: pd.DataFrame, answer: pd.DataFrame) -> pd.DataFrame:
        row = block.iloc[0]
        lengths = np.asarray(row["lengths"], np.int64)
        tokens, known = _tokens(row["tokens"], row["size"]), np.zeros(len(answer), np.int64)
        known[answer["pos"]] = answer["n"]
        classes = word_classes(list(row["words"]))
        ends = np.cumsum(lengths)

        def per_text(value: np.ndarray) -> np.ndarray:
            return np.add.reduceat(value[tokens], ends - lengths)

        base = np.log10((known + 1) / (size["n"] + size["types"] + 1))
        inside = np.log10((known + 1) / model.within[classes])
        return pd.DataFrame(
            {
                "doc_id": pd.array([None if d is None or d != d else int(d) for d in row["doc_ids"]], "Int64"),
                "held_out": np.asarray(row["held_out"], bool),
                "n_tokens": lengths,
                "n_known": per_text((known > 0).astype(np.int64)),
                "train_tokens": size["n"],
                "base_score": per_text(base),
                "score": log_likelihoods(model, classes[tokens], lengths) + per_text(inside),
            }
        )

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    stored = spark.read.schema(_BLOCKS).parquet(path).drop("counts")
    return stored.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(score, schema)
