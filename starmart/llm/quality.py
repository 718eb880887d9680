"""Quality rules whose limits follow the corpus instead of fixed numbers.

Every text is measured once: length, long or short words, symbols, repeated lines and
repeated word sequences.  The measures of each language and source are summarised in
mergeable quantile sketches, merged again into one sketch per language.  A document
fails when a measure lies far outside the usual spread of its own group, where a small
group leans on its language: both limits are averaged by the number of documents
behind them.  Two fixed base rules, for very short and for mostly repeated texts,
apply everywhere.

Everything is a DataFrame expression.  A NULL text has no words and fails the base
rule; a NULL language or source is a group of its own; repeated rows are judged alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.expressions import let, pieces, text_or_empty
from starmart.session import ensure_checkpoint_dir, run_dir

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# measure -> smallest spread that is taken for real, so that a group in which nearly
# all documents agree does not reject the first one that differs a little
SPREADS = {"symbol_share": 0.02, "dup_line_share": 0.1, "repeat_share": 0.1, "word_length": 0.5}
FENCE = 4.0
LANGUAGE_WEIGHT = 50  # documents of its language that count beside a group's own


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = let(hashes, lambda h: F.transform(h, lambda x, i: F.struct(F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2)).alias("h"), i.alias("i"))))
    ordered = F.sort_array(F.slice(windows, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))))
    twice = let(
        ordered,
        lambda s: F.filter(s, lambda x, i: (x["h"] == F.get(s, i + 1)["h"]) | ((i > 0) & (x["h"] == F.get(s, F.greatest(i - 1, F.lit(0)))["h"]))),
    )
    starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
    # each window adds the words that the one before it has not covered
    return F.aggregate(
        starts,
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")),
        lambda a: a["n"],
    )


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with one more column ``quality`` holding the counts and shares of each text."""
    text = text_or_empty()
    squeezed = F.translate(text, SPACE, "")
    words = pieces(text, "[\\x20\\x09-\\x0D]+")
    lines = F.filter(F.split(text, "\n"), lambda x: F.trim(x, F.lit(SPACE)) != "")
    counts = let(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(squeezed).cast("long").alias("word_chars"),
            (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
            let(lines, F.size).cast("long").alias("n_lines"),
            _repeated_words(w).alias("n_repeat_words"),
        ),
    )
    return docs.withColumn("quality", counts)


def _shares(q: Column) -> dict[str, Column]:
    words = F.greatest(q["n_words"], F.lit(1))
    return {
        "symbol_share": q["n_symbols"] / words,
        "dup_line_share": q["n_dup_lines"] / F.greatest(q["n_lines"], F.lit(1)),
        "repeat_share": q["n_repeat_words"] / words,
        "word_length": q["word_chars"] / words,
    }


def base_failed(q: Column) -> Column:
    """Too short, or more than half of the words stand in repeated windows."""
    return (q["n_words"] < MIN_WORDS) | (100 * q["n_repeat_words"] > MAX_REPEATED_PERCENT * q["n_words"])


def limits(measured: DataFrame) -> DataFrame:
    """Lowest and highest usual value of each measure per language and source.

    Only documents that pass the base rules are summarised.
    """
    q = F.col("quality")
    usable = measured.where(~base_failed(q)).select("lang", "source", *[c.alias(n) for n, c in _shares(q).items()])
    by_source = usable.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in SPREADS]
    )
    by_lang = by_source.groupBy(F.col("lang").alias("of_lang")).agg(*[F.kll_merge_agg_double(m).alias(f"lang_{m}") for m in SPREADS])

    def fence(sketch: str, measure_name: str) -> tuple[Column, Column]:
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(r)) for r in (0.25, 0.75))
        reach = FENCE * F.greatest(high - low, F.lit(SPREADS[measure_name]))
        return low - reach, high + reach

    own = F.col("n") / (F.col("n") + LANGUAGE_WEIGHT)
    out = []
    for m in SPREADS:
        for side, mine, wide in zip(("min", "max"), fence(m, m), fence(f"lang_{m}", m), strict=True):
            out.append((own * mine + (1 - own) * wide).alias(f"{side}_{m}"))
    joined = by_source.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang")))
    return joined.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *out)


def judge(measured: DataFrame) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept`` inside ``quality``; reads its input twice.

    A group without a usable document has no limits and is judged by the base rules.
    """
    # stored, so that Spark knows how small the limits are and leaves the documents where they lie
    path = run_dir(measured.sparkSession, "quality-limits")
    limits(measured).write.parquet(path)
    bounds = measured.sparkSession.read.parquet(path)
    q = F.col("quality")
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    usual = F.lit(True)
    for name, share in _shares(q).items():
        usual &= share.between(F.col(f"min_{name}"), F.col(f"max_{name}"))
    verdict = ~base_failed(q) & F.coalesce(usual, F.lit(True))
    judged = measured.join(bounds, same, "left").withColumn(
        "quality", q.withField("base_failed", base_failed(q)).withField("kept", verdict)
    )
    return judged.drop("of_lang", "of_source", *[f"{side}_{m}" for m in SPREADS for side in ("min", "max")])


def quality_report(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every document, without its text."""
    ensure_checkpoint_dir(docs.sparkSession)
    # stored, because both the limits and the verdicts read the measures
    measured = measure(docs).select("doc_id", "lang", "source", "quality").checkpoint()
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judge(measured).select("doc_id", *[f"quality.{c}" for c in columns], "lang", "source")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, with all their columns."""
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "measured-documents")
    # whole rows travel inside one column, so their names cannot clash with those used here
    rows = docs.select(F.struct("*").alias("row"), "text", "lang", "source")
    measure(rows).drop("text").write.parquet(path)
    return judge(spark.read.parquet(path)).where("quality.kept").select("row.*")
