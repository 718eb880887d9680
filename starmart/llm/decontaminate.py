"""Find training texts that contain benchmark items, copied or edited.

Passages and items are joined on rare pairs of neighbouring words, and each pair of text
and item that meets is aligned by Smith-Waterman over words, which tolerates replaced,
added and missing words.  An item counts as contained when the alignment reaches
``MIN_SCORE`` of a perfect one.

An alignment that good holds a known number of the item's word pairs.  Up to a third as
many, the most common ones, are no seeds; at least two thirds must then be found among the
rest, so nothing is missed however the edits are spread, and common wording joins little.
Texts are first held against a bitmap of all seeds, of bounded size, and only the places
that it marks are shuffled.

Items of fewer than ``MIN_WORDS`` words count only where they stand whole and unchanged,
since parts of such wording recur by chance; of fewer than ``PHRASE_WORDS``, they are
reported but remove no text.  In scripts written without blanks between words, each
character counts as a word.  NULL and empty texts contain nothing; repeated rows are
reported alike.  A very long text costs in proportion to its words.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import ensure_checkpoint_dir

MIN_WORDS = 8
PHRASE_WORDS = 3
MIN_SCORE = 0.6
MATCH, MISMATCH, GAP = 2, -1, -1
#: The bitmap of seeds has 16 bits for each of them, but at least and at most 2 to these powers.
BITMAP_POWERS = 15, 27
_WORD = re.compile(r"[^\W_]+")
# Thai, Lao, Burmese, Khmer, kana and Chinese characters
_UNSPACED = (
    r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff"
    r"\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
)
_WORD_OR_CHARACTER = re.compile(rf"[^\W_{_UNSPACED}]+|(?=\w)[{_UNSPACED}]")


def split_words(text: str | None) -> list[str]:
    """Lower-case words of a text, and the single characters of scripts without blanks."""
    text = (text or "").lower()
    return (_WORD if text.isascii() else _WORD_OR_CHARACTER).findall(text)


class WordNumbers(dict):
    """A 64-bit number for every word, the same in all tasks; forgotten when too many are held."""

    def __missing__(self, word: str) -> int:
        import xxhash

        if len(self) >= 1_000_000:
            self.clear()
        number = self[word] = xxhash.xxh64_intdigest(word)
        return number

    def of(self, text: str | None) -> np.ndarray:
        words = split_words(text)
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def word_pairs(numbers: np.ndarray) -> np.ndarray:
    """A number for each pair of neighbouring words."""
    return (numbers[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ numbers[1:]) * np.uint64(0xC2B2AE3D27D4EB4F)


def align(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Best Smith-Waterman score of ``item`` in ``text`` and the text position where it ends."""
    slope = GAP * np.arange(len(text) + 1)
    row, best, end = np.zeros(len(text) + 1, np.int64), 0, 0
    for word in item:
        diagonal = row[:-1] + np.where(text == word, MATCH, MISMATCH)
        row = np.maximum(row + GAP, 0)
        row[1:] = np.maximum(row[1:], diagonal)
        # a gap in the item costs GAP per text word, so it is a running maximum
        row = np.maximum.accumulate(row - slope) + slope
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best, end


def place_of_item(item: np.ndarray, text: np.ndarray, seeds: np.ndarray, least: int) -> tuple[float, int, int] | None:
    """``(score, first_word, last_word)`` of the best copy of ``item`` in ``text``, if there is one.

    ``seeds`` are the places in the text where seeds of the item begin; a copy has ``least`` of them.
    """
    size = len(item)
    if size < MIN_WORDS:
        starts = np.unique(seeds[:, None] - np.arange(size))
        starts = starts[(starts >= 0) & (starts <= len(text) - size)]
        whole = np.flatnonzero((text[starts[:, None] + np.arange(size)] == item).all(axis=1))
        return (1.0, int(starts[whole[0]]), int(starts[whole[0]]) + size - 1) if len(whole) else None
    # A copy spans less than two lengths of its item.  Stretches of four lengths start every
    # two lengths, so one of them holds it whole; each seed lies in two stretches.
    block = seeds // (2 * size)
    blocks, shared = np.unique(np.concatenate([block, block[block > 0] - 1]), return_counts=True)
    perfect, best = MATCH * size, (0, 0, 0)
    for first in (2 * size * blocks[shared >= least]).tolist():
        stretch = text[first : first + 4 * size]
        # each word of the item that the stretch has can match once at most
        if MATCH * np.isin(item, stretch).sum() < MIN_SCORE * perfect:
            continue
        score, end = align(item, stretch)
        if score > best[0]:
            best = score, first, end
            if score == perfect:
                break
    score, first, end = best
    if score < MIN_SCORE * perfect:
        return None
    # the same alignment read backwards ends where it starts
    _, back = align(item[::-1], text[first : first + end][::-1])
    return score / perfect, first + end - back, first + end - 1


def _benchmark_words(benchmark: DataFrame) -> DataFrame:
    """``(item, item_id, words, grams)`` of every item with a word; a single word is its own gram."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = WordNumbers()
        for batch in batches:
            words = [numbers.of(t.as_py()) for t in batch["text"]]
            grams = [word_pairs(w) if len(w) > 1 else w for w in words]
            columns = [pa.array([x.view(np.int64) for x in side], pa.list_(pa.int64())) for side in (words, grams)]
            yield pa.RecordBatch.from_arrays([batch["item_id"], *columns], ["item_id", "words", "grams"])

    rows = benchmark.select(F.col("item_id").cast("long"), "text")
    rows = rows.mapInArrow(run, "item_id long, words array<long>, grams array<long>").where(F.size("words") > 0)
    return rows.withColumn("item", F.monotonically_increasing_id()).checkpoint()


def rare_seeds(items: DataFrame) -> DataFrame:
    """``(gram, item, least, size)``: each item's rarer word pairs, how many of them any copy has, and its words."""
    size = F.size("words")
    # a copy with m matches and e errors scores at most 2m - e and holds at least m - e - 1 pairs
    held = F.when(size < MIN_WORDS, F.size("grams")).otherwise(F.ceil((MATCH * MIN_SCORE - 1) * size - 1))
    passed_over = F.when(size < MIN_WORDS, held - 1).otherwise(F.floor(held / 3))
    grams = items.select("item", size.alias("size"), (held - passed_over).cast("int").alias("least"), passed_over.alias("common"), F.explode("grams").alias("gram"))
    use = grams.groupBy("gram").count()
    common_first = Window.partitionBy("item").orderBy(F.desc("count"), "gram")
    ranked = grams.join(use, "gram").withColumn("rank", F.row_number().over(common_first))
    return ranked.where("rank > common").select("gram", "item", "least", "size").distinct().checkpoint()


def _bitmap(seeds: DataFrame) -> np.ndarray:
    """One bit for each value of the seeds' upper bits."""
    wanted = math.ceil(math.log2(16 * max(1, seeds.count())))
    power = min(max(wanted, BITMAP_POWERS[0]), BITMAP_POWERS[1])
    bit = F.shiftrightunsigned("gram", 64 - power) + 1
    rows = seeds.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bitmap = np.zeros((1 << (power - 15), 4096), np.uint8)
    for bucket, bits in rows.collect():
        bitmap[bucket - 1] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def _seed_places(docs: DataFrame, bitmap: np.ndarray, single_words: bool) -> DataFrame:
    """``(doc_id, content, gram, at)`` of the places in the texts that the bitmap marks."""
    shift = np.uint64(64 - int(math.log2(8 * len(bitmap))))
    names = ["doc_id", "content", "gram", "at"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = WordNumbers()
        for batch in batches:
            rows, grams, places = [], [], []
            for row, text in enumerate(batch["text"]):
                words = numbers.of(text.as_py())
                for found in (word_pairs(words), words) if single_words else (word_pairs(words),):
                    bit = found >> shift
                    at = np.flatnonzero(bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
                    rows.append(np.full(len(at), row))
                    grams.append(found[at].view(np.int64))
                    places.append(at.astype(np.int32))
            if rows:
                row = pa.array(np.concatenate(rows))
                columns = [batch["doc_id"].take(row), batch["content"].take(row), *(pa.array(np.concatenate(c)) for c in (grams, places))]
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.mapInArrow(run, "doc_id long, content long, gram long, at int")


def _named(docs: DataFrame) -> DataFrame:
    """Texts with a name that holds even where ids are missing or repeated: the id and a hash of the text."""
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("content"), "text")


def _found(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each text and each benchmark item that it contains, with the item's number of words."""
    ensure_checkpoint_dir(docs.sparkSession)
    items = _benchmark_words(benchmark)
    seeds = rare_seeds(items)
    single_words = not items.where(F.size("words") == 1).isEmpty()
    places = _seed_places(_named(docs), _bitmap(seeds), single_words)
    # a copy lies whole in one of the overlapping stretches that place_of_item takes
    block = F.floor(F.col("at") / (2 * F.col("size")))
    met = places.join(seeds, "gram").select("doc_id", "content", "item", "least", "at", F.explode(F.array(block, block - 1)).alias("stretch"))
    # repeated rows have the same places, so each place counts once
    stretches = met.groupBy("doc_id", "content", "item", "stretch").agg(F.collect_set("at").alias("at"), F.first("least").alias("least"))
    shared = stretches.where(F.size("at") >= F.col("least")).groupBy("doc_id", "content", "item")
    shared = shared.agg(F.array_distinct(F.flatten(F.collect_list("at"))).alias("seeds"), F.first("least").alias("least"))
    pairs = shared.join(items.select("item", "item_id", "words"), "item")
    of_text = pairs.groupBy(F.col("doc_id").alias("of_id"), F.col("content").alias("of_content")).agg(
        F.collect_list(F.struct("item_id", "words", "seeds", "least")).alias("items")
    )
    texts = _named(docs)
    texts = texts.join(of_text, texts["content"].eqNullSafe(F.col("of_content")) & texts["doc_id"].eqNullSafe(F.col("of_id")))
    names = ["doc_id", "item_id", "score", "first_word", "last_word", "content", "item_words"]
    types = [pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int32(), pa.int64(), pa.int32()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = WordNumbers()
        for batch in batches:
            found = []
            for doc_id, content, text, candidates in zip(*(batch[c] for c in ("doc_id", "content", "text", "items")), strict=True):
                words = numbers.of(text.as_py())
                for item in candidates.as_py():
                    own = np.array(item["words"], np.int64).view(np.uint64)
                    place = place_of_item(own, words, np.array(item["seeds"], np.int64), item["least"])
                    if place:
                        found.append((doc_id.as_py(), item["item_id"], *place, content.as_py(), len(own)))
            columns = zip(*found, strict=True) if found else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    schema = "doc_id long, item_id long, score double, first_word int, last_word int, content long, item_words int"
    return texts.select("doc_id", "content", "text", "items").mapInArrow(run, schema)


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each benchmark item found in a text of ``docs``.

    Returns ``doc_id``, ``item_id``, ``score`` (1 is a perfect copy) and the text's
    ``first_word`` and ``last_word`` of the passage, counted from 0.
    """
    return _found(docs, benchmark).drop("content", "item_words")


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text contains no benchmark item, with all their columns.

    Items of fewer than ``PHRASE_WORDS`` words remove nothing: they stand in many texts that
    never saw the benchmark.
    """
    found = _found(docs, benchmark).where(F.col("item_words") >= PHRASE_WORDS)
    found = found.select(F.col("doc_id").alias("of_id"), F.col("content").alias("of_content")).distinct().checkpoint()
    same = F.xxhash64(docs["text"]).eqNullSafe(found["of_content"]) & docs["doc_id"].cast("long").eqNullSafe(found["of_id"])
    return docs.join(found, same, "left_anti")
