"""Find credentials in texts, and mask them.

Three kinds are found by their form: values assigned to a name such as ``password``
or ``api_key``, access key ids, and long hexadecimal strings.  Any other long unbroken
string is a candidate: a window of 20 characters slides over it, and the Shannon
entropy inside the window is kept up to date from character counts, one character
entering and one leaving at a time.  A candidate counts as ``entropy`` when its
highest window reaches the limit of its character class (hexadecimal, letters only, or
mixed) and nothing on the allow-list explains it: neither a pattern (identifiers,
placeholders) nor words that can be spoken, which make up most of a path, a web address or
a name in a program and little of a random key.

Everything is a DataFrame expression.  Positions are code points, the end exclusive.  A
NULL text is empty and has no secrets; repeated rows are searched alike.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.expressions import let, text_or_empty

NAMES = "(?i:(password|passwd|secret|token|api_?key))"
ASSIGNED = NAMES + "[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
HEXADECIMAL = "[0-9a-f]{24,}"
CANDIDATE = "[A-Za-z0-9+/_-]{20,}"
KINDS = ["assign", "access", "hex", "entropy"]

WINDOW = 20
# bits per character that a window must reach, by character class
LIMITS = {"^[0-9a-fA-F]+$": 3.0, "^[A-Za-z]+$": 4.0}
MIXED_LIMIT = 3.7
ALLOWED = [
    "^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",  # UUID
    "(?i)example|placeholder|changeme|your[-_]|xxxx",
    "^[0-9_/+-]+$",  # dates, numbers and rules
    "^[A-Za-z]+([-_/][A-Za-z]+)+$",  # words joined by hyphens, identifiers, paths
]
# the words of paths and names, and those of them in which vowels and consonants take turns
WORD = "[A-Z]?[a-z]{3,}|[A-Z]{3,}"
SPOKEN = "(?i)^(?=.*[aeiouy])[^aeiouy]{0,3}([aeiouy]{1,3}[^aeiouy]{1,3})*[aeiouy]{0,3}$"
MASK = "[SECRET]"

# the characters that CANDIDATE allows lie between "+" and "z"
_FIRST, _CODES = ord("+"), ord("z") - ord("+") + 1
_SPAN = "array<struct<start:int,kind:int,end:int>>"


def _spans(text: Column, pattern: str, kind: int, keep=None) -> Column:
    """Spans of all matches of ``pattern``; ``keep`` filters them by their second group's or own text."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    judged = F.regexp_extract_all(text, F.lit(pattern), F.lit(2)) if kind == 0 else found
    # a match begins after all earlier gaps and matches
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"), judged.alias("judged"))
    none = F.array().cast(_SPAN)

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.char_length(x["gap"])
        end = start + F.coalesce(F.char_length(x["match"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        good = x["match"].isNotNull() & (keep(x["judged"]) if keep else F.lit(True))
        return F.struct(end.alias("at"), F.when(good, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])


def highest_entropy(candidate: Column) -> Column:
    """Largest Shannon entropy, in bits per character, of any window of the candidate."""
    # n * log2(n) for every count that a window can hold
    weight = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(WINDOW + 2)])

    def change(state: Column, code: Column, by: int) -> Column:
        old = F.get(state["counts"], code)
        counts = F.concat(
            F.slice(state["counts"], F.lit(1), code),
            F.array(old + by),
            F.slice(state["counts"], code + 2, F.lit(_CODES)),
        )
        return F.struct(counts.alias("counts"), (state["sum"] + F.get(weight, old + by) - F.get(weight, old)).alias("sum"))

    def scan(codes: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            entered = let(F.struct(state["counts"], state["sum"]), lambda s: change(s, F.get(codes, i), 1))
            moved = let(entered, lambda s: F.when(i >= WINDOW, change(s, F.get(codes, F.greatest(i - WINDOW, F.lit(0))), -1)).otherwise(s))
            return let(
                moved,
                lambda s: F.struct(
                    s["counts"].alias("counts"),
                    s["sum"].alias("sum"),
                    F.when(i >= WINDOW - 1, F.greatest(state["best"], math.log2(WINDOW) - s["sum"] / WINDOW))
                    .otherwise(state["best"])
                    .alias("best"),
                ),
            )

        start = F.struct(
            F.array_repeat(F.lit(0), _CODES).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("best")
        )
        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), start, step, lambda s: s["best"])

    characters = F.filter(F.split(candidate, ""), lambda c: c != "")
    return let(F.transform(characters, lambda c: F.ascii(c) - _FIRST), scan)


def _readable(candidate: Column) -> Column:
    """Whether at least half of the characters stand in words that can be spoken."""
    words = F.filter(F.regexp_extract_all(candidate, F.lit(WORD), F.lit(0)), lambda w: w.rlike(SPOKEN))
    return 2 * F.char_length(F.array_join(words, "")) >= F.char_length(candidate)


def _random_looking(allowed: list[str]):
    def judge(candidate: Column) -> Column:
        limit = F.lit(MIXED_LIMIT)
        for character_class, bits in LIMITS.items():
            limit = F.when(candidate.rlike(character_class), F.lit(bits)).otherwise(limit)
        known = _readable(candidate)
        for pattern in allowed:
            known |= candidate.rlike(pattern)
        return F.when(known, F.lit(False)).otherwise(highest_entropy(candidate) >= limit)

    return judge


def find_secrets(docs: DataFrame, allowed: list[str] | None = None) -> DataFrame:
    """``docs`` with one more column ``secrets``: the spans found, by start and then kind.

    Each span has ``start``, ``end`` and ``kind``, a position in ``KINDS``.  ``allowed``
    replaces the patterns of the allow-list, which applies to entropy candidates only; a candidate that
    overlaps a span of another kind is not reported twice.
    """
    text, none = text_or_empty(), F.array().cast(_SPAN)

    def when(condition: Column, spans: Column) -> Column:
        return F.when(condition, spans).otherwise(none)

    formed = F.concat(
        when(text.rlike(NAMES), _spans(text, ASSIGNED, 0, lambda value: F.char_length(value) >= 6)),
        when(text.contains("AKIA"), _spans(text, ACCESS_KEY, 1)),
        when(text.rlike(HEXADECIMAL), _spans(text, HEXADECIMAL, 2)),
    )
    candidates = when(
        text.rlike(CANDIDATE), _spans(text, CANDIDATE, 3, _random_looking(ALLOWED if allowed is None else allowed))
    )
    both = let(
        formed,
        lambda f: F.concat(
            f, F.filter(candidates, lambda c: ~F.exists(f, lambda x: (x["start"] < c["end"]) & (c["start"] < x["end"])))
        ),
    )
    return docs.withColumn("secrets", F.sort_array(both))


def describe(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def mask_secrets(found: DataFrame) -> DataFrame:
    """The output of :func:`find_secrets` with every span in ``text`` replaced by a mask; NULL stays NULL."""
    text = F.col("text")

    def step(state: Column, s: Column) -> Column:
        between = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        return F.when(
            s["start"] >= state["at"],
            F.struct(s["end"].alias("at"), F.concat(state["out"], F.array(between, F.lit(MASK))).alias("out")),
        ).otherwise(F.struct(F.greatest(state["at"], s["end"]).alias("at"), state["out"].alias("out")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    masked = F.aggregate(
        F.col("secrets"), start, step, lambda s: F.concat(F.array_join(s["out"], ""), F.substring(text, s["at"] + 1, F.char_length(text)))
    )
    return found.withColumn("text", F.when(F.size("secrets") > 0, masked).otherwise(text))


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with all its rows and columns and with its secrets masked; ``n_chars`` follows the text."""
    masked = mask_secrets(find_secrets(docs.select(F.struct("*").alias("row"), "text")))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.when(F.size("secrets") > 0, F.char_length("text")).otherwise(F.col("row.n_chars"))
        row = row.withField("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return masked.select(row.alias("row")).select("row.*")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document the number of secrets of each formed kind, a digest of those spans, and all spans."""
    spans = F.col("secrets")

    def number(kind: int) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    formed = F.filter(spans, lambda s: s["kind"] < 3)
    return find_secrets(docs.select("doc_id", "text")).select(
        "doc_id",
        *[number(k).alias(f"n_{KINDS[k]}") for k in range(3)],
        F.sha2(describe(formed), 256).alias("base_sha256"),
        describe(spans).alias("spans"),
    )
