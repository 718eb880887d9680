"""Quality rules, licences, secrets, pseudonyms and chat text against plain Python."""

import hashlib
import math
import os
import random
import re
import string
from collections import Counter, defaultdict
from pathlib import Path

from pyspark.sql import functions as F

from starmart.llm import chat, licences, pseudonyms, quality, secret_scan

WORD = r"[^\x20\x09-\x0D]+"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def measures(text):
    words = re.findall(WORD, text)
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_quality_measures_equal_a_count_by_hand(odd_documents, texts):
    for r in quality.quality_report(odd_documents).where("doc_id is not null").collect():
        assert measures(texts[r.doc_id]) == tuple(r)[1:6]
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_blank_lines_are_no_repeated_lines(spark):
    paragraphs = [" ".join(f"w{i}x{j}" for j in range(10)) for i in range(12)]
    texts = ["\n\n".join(paragraphs), "\n \t\n\r\n\n \t\n".join([*paragraphs, paragraphs[0]]), "\n\n \n \n"]
    rows = spark.createDataFrame([(i, t, "en", "web") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    found = {r.doc_id: tuple(r)[1:6] for r in quality.quality_report(rows).collect()}
    assert found == {i: measures(t) for i, t in enumerate(texts)} and [found[i][3] for i in range(3)] == [0, 1, 0]


def test_limits_follow_each_source(spark):
    rng = random.Random(1)
    # made-up sources: one writes a symbol after a third of its words, the other hardly any
    def text(share):
        return " ".join(f"w{rng.randrange(10**6)}" + "#" * (rng.random() < share) for _ in range(80))

    rows = [(i, text(0.33), "en", "noisy") for i in range(400)] + [(1000 + i, text(0), "en", "plain") for i in range(400)]
    rows += [(1, text(0.33), "en", "plain")] + [(2000, None, None, None)]
    kept = {(r.doc_id, r.source): r.kept for r in quality.quality_report(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert sum(v for (_, s), v in kept.items() if s == "noisy") > 390
    assert not kept[1, "plain"] and not kept[2000, None]
    assert sum(v for (_, s), v in kept.items() if s == "plain") == 400


def test_kept_rows_are_unchanged(odd_documents):
    kept = quality.keep_good(odd_documents)
    assert kept.columns == odd_documents.columns
    assert kept.exceptAll(odd_documents).isEmpty() and not kept.isEmpty()


def test_licence_phrases_and_templates(spark, odd_documents, texts):
    for r in licences.licence_report(odd_documents).where("doc_id is not null").collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(texts[r.doc_id]))
        places = [(i, v) for p, v in licences.PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        at = [i for i, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(at), min(at, default=None), max(at, default=None))
        assert r.base_labels == ",".join(sorted({v for _, v in places}))
    notices = [(i, "Some code.\n" + text.upper()) for i, (text, _) in enumerate(licences.TEMPLATES.values())]
    notices.append((99, "redistribution of binary source, modification permitted, conditions"))
    found = {r.doc_id: r.labels for r in licences.licence_report(spark.createDataFrame(notices, "doc_id long, text string")).collect()}
    # the notices of two relatives of the GPL hold its plain phrase as well
    both = {"agpl": "agpl,gpl", "lgpl": "gpl,lgpl"}
    assert [found[i] for i in range(len(licences.TEMPLATES))] == [both.get(x, x) for x in licences.TEMPLATES] and found[99] == ""


def test_edited_notices_and_identifiers(spark):
    chance = random.Random(2)
    edited = {}
    for label, (text, key) in licences.TEMPLATES.items():
        words, start = text.split(), text[: text.index(key)].count(" ")
        # one word in ten outside the key phrase is replaced
        for i in chance.sample([i for i in range(len(words)) if not start <= i < start + len(key.split())], len(words) // 10):
            words[i] = "other"
        edited[label] = "/* " + " ".join(words).capitalize() + ". */ int main() {}"
    rows = {
        **edited,
        "-mit": "// SPDX-License-Identifier: MIT\nint x;",
        "-apache": "# SPDX-License-Identifier: Apache-2.0",
        "-cc-by-sa": "SPDX-License-Identifier: CC-BY-SA-4.0",
        "-": "SPDX-License-Identifier: CC-BY-NC-4.0, or SPDX-License-Identifier:",
        "--cc-by-sa": "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.",
        "--": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    }
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(rows.values())], "doc_id long, text string")
    found = dict(zip(rows, [r.labels.split(",") for r in licences.licence_report(frame).orderBy("doc_id").collect()]))
    assert {k: v for k, v in found.items() if k.lstrip("-") not in v} == {}
    assert all(set(v) <= {k.lstrip("-"), "gpl"} for k, v in found.items()), found


ASSIGNED = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def formed_secrets(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(f"{secret_scan.KINDS[k]}:{a}:{b}" for a, k, b in sorted(found))


def test_secret_spans(spark):
    rng = random.Random(3)
    # made-up credentials and fragments of them
    parts = ["token", "password", "api_key", "=", ":", " ", '"', "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "abcdef", "é𝒳", "\n"]
    texts = ["", "password: token: abcdefgh", *("".join(rng.choices(parts, k=12)) for _ in range(300))]
    rows = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")
    for r in secret_scan.secret_report(rows).collect():
        expected = formed_secrets(texts[r.doc_id] if r.doc_id >= 0 else "")
        assert r.base_sha256 == hashlib.sha256(expected.encode()).hexdigest()


def test_random_keys_are_found_and_ordinary_text_is_not(spark):
    library, chance = Path(os.__file__).parent, random.Random(1)
    sources = [library / x for x in ("http/client.py", "unittest/case.py", "logging/config.py", "email/header.py", "ssl.py")]
    text = " ".join(p.read_text("utf-8") for p in sources)
    ordinary = {str(p) for d in ("http", "unittest", "email", "importlib", "multiprocessing") for p in (library / d).rglob("*.py")}
    ordinary |= set(re.findall(r"\w{20,}", text)) | {
        "/usr/lib/python3/dist-packages/numpy/core",
        "https://news.example.org/2024/03/14/storm-brings-record-rain-to-the-coast",
        "MyHttpRequestHandlerV2Factory",
    }
    # keys made up for the test
    keys = ["".join(chance.choices(string.ascii_letters + string.digits + extra, k=k)) for extra in ("", "+/") for k in (24, 32, 40) for _ in range(60)]
    rows = [(i, t) for i, t in enumerate([*ordinary, *keys])]
    found = {r.doc_id for r in secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).where("size(secrets) > 0").collect()}
    masked = [t for i, t in rows[: len(ordinary)] if i in found]
    assert len(ordinary) > 150 and len(masked) < 0.02 * len(ordinary), masked
    assert sum(i >= len(ordinary) for i in found) > 0.9 * len(keys)


def test_entropy_finds_random_strings_only(spark):
    # made-up key, identifier, path and long word
    text = "a aB3xK9mQ2pL7vR5tY8wZ1cN4 b 123e4567-e89b-12d3-a456-426614174000 some/long/path/of/many/words Rechtsschutzversicherungsgesellschaften"
    found = secret_scan.without_secrets(spark.createDataFrame([(1, text, len(text))], "doc_id long, text string, n_chars long"))
    row = found.first()
    assert row.text == text.replace("aB3xK9mQ2pL7vR5tY8wZ1cN4", secret_scan.MASK) and row.n_chars == len(row.text)


def test_window_entropy(spark):
    rng = random.Random(5)
    candidates = ["".join(rng.choices("abcXYZ0189+/_-", k=rng.randint(20, 50))) for _ in range(30)]
    for s, found in spark.createDataFrame([(c,) for c in candidates], "s string").select("s", secret_scan.highest_entropy(F.col("s"))).collect():
        windows = [s[i : i + 20] for i in range(len(s) - 19)]
        assert abs(found - max(-sum(n / 20 * math.log2(n / 20) for n in Counter(w).values()) for w in windows)) < 1e-9


def test_pseudonyms_keep_format_and_links(spark):
    key = b"test key"
    # made-up personal data; the second card number has a wrong check digit
    text = "4111 1111 1111 1111, 4111111111111112, 4111111111111111, +1 (499) 555-6503 on 2024-02-29, 10.0.0.1, una.8@mail.example"
    new, counts = pseudonyms.pseudonymise(text, key)
    assert pseudonyms.pseudonymise(new, key, inverse=True)[0] == text
    assert re.sub("[0-9]", "0", new).startswith("0000 0000 0000 0000, 0000000000000000, 0000000000000000, +0 (000) 000-0000 on 0000-00-00, ")
    parts = new.split(", ")
    assert parts[0].replace(" ", "") == parts[2] != "4111111111111111" and parts[1] == "4111111111111112"
    assert counts == {"card": 2, "date": 1, "email": 1, "ip": 1, "phone": 1, "account": 0, "person": 0}
    for size in (1, 2, 10, 73):
        assert sorted(pseudonyms.permute(i, size, key, "x") for i in range(size)) == list(range(size))
    rows = pseudonyms.pseudonymise_documents(spark.createDataFrame([(1, text), (None, text), (2, None)], "doc_id long, text string"), key)
    assert {r.doc_id: r.text for r in rows.collect()} == {1: new, None: new, 2: None}


def test_values_beside_other_numbers_are_replaced():
    key = b"test key"
    # made-up personal data
    card, phone = (pseudonyms.pseudonymise(x, key)[0] for x in ("4111 1111 1111 1111", "555-123-4567"))
    for around in ("{} 12/27", "{} 123", "{}-123", "{} 2027", "27 {}", "no. 3 {} 1 2", "{}"):
        assert pseudonyms.pseudonymise(around.format("4111 1111 1111 1111"), key)[0] == around.format(card)
    for around in ("{} 2024", "1985 {}", "{} 1999 12", "{} 2021", "{} 2022", "{} 2023"):
        assert pseudonyms.pseudonymise(around.format("555-123-4567"), key)[0] == around.format(phone)
    both = "4111 1111 1111 1111 555-123-4567 4111 1111 1111 1111 12/27"
    assert pseudonyms.pseudonymise(both, key) == (f"{card} {phone} {card} 12/27", {**dict.fromkeys(pseudonyms.KINDS, 0), "card": 2, "phone": 1})
    unchanged = "4111 1111 1111 1112 12/27, 1 2 3 4 5 6 7 8 9 10 11 12"
    assert pseudonyms.pseudonymise(unchanged, key)[0] == unchanged


def test_accounts_addresses_and_person_numbers():
    key = b"test key"
    # made-up personal data; the account numbers are those that public examples use
    values = {
        "person": "123-45-6789",
        "phone": "020 7946 0958",
        "account": "DE89 3704 0044 0532 0130 00",
        "ip": "2001:db8:85a3::8a2e:370:7334",
        "email": "иван@mail.ru",
    }
    for kind, value in {**values, "phone ": "555 123 4567", "account ": "GB82WEST12345698765432"}.items():
        new, counts = pseudonyms.pseudonymise(f"It is {value}, so", key)
        assert new != f"It is {value}, so" and pseudonyms.pseudonymise(new, key, inverse=True)[0] == f"It is {value}, so", value
        assert counts == {**dict.fromkeys(pseudonyms.KINDS, 0), kind.strip(): 1}, value
    both = pseudonyms.pseudonymise("DE89370400440532013000 and DE89 3704 0044 0532 0130 00", key)[0].split(" and ")
    assert both[0] == both[1].replace(" ", "") and both[0].startswith("DE")
    unchanged = "at 12:30:45 or ::1, DE88 3704 0044 0532 0130 00, std::vector::size, 1700000000, §@example.org"
    assert pseudonyms.pseudonymise(unchanged, key) == (unchanged, dict.fromkeys(pseudonyms.KINDS, 0))


def test_dates_and_phones_of_other_countries():
    key = b"test key"

    def new(text):
        return pseudonyms.pseudonymise(text, key)[0]

    # made-up personal data
    year, month, day = new("1985-03-14").split("-")
    assert (year, month, day) != ("1985", "03", "14")
    assert new("14/03/1985, 14.03.1985. 03/14/1985 1985/03/14") == f"{day}/{month}/{year}, {day}.{month}.{year}. {month}/{day}/{year} {year}/{month}/{day}"
    assert new("14.3.1985") == f"{day}.{int(month)}.{year}" and new("31.02.1985 1.2.3") == "31.02.1985 1.2.3"
    london = new("+44 20 7946 0958")
    assert london.startswith("+44 ") and london != "+44 20 7946 0958"
    digits = re.sub(r"\D", "", london)
    for same in ("+442079460958", "+44 (0)20 7946 0958", "+44 207-946-0958", "+44 20 7946 0958 2024"):
        assert re.sub(r"\D", "", new(same).replace("(0)", "").removesuffix(" 2024")) == digits
    for text in ("+33 1 23 45 67 89", "+47 12 34 56 78", "+49 (0)30 123456", "+380 44 123 4567", "14.03.1985"):
        changed, counts = pseudonyms.pseudonymise(text, key)
        assert changed != text and sum(counts.values()) == 1 and pseudonyms.pseudonymise(changed, key, inverse=True)[0] == text


def test_chat_text_gives_every_turn_back(spark, odd):
    # made-up turns that imitate the template
    turns = [(1, 0, "user", "a <| \\ <\\| <|end|>"), (1, 1, "user", "\\<|start|>x<|text|>"), (1, 2, "assistant", "<"), (1, 3, "assistant", None)]
    turns += [(2, None, None, None), (2, 1, "assistant", "é𝒳\n"), (2, 1, "assistant", "é𝒳\n"), (None, 0, "user", "x")]
    schema = "conv_id long, turn int, role string, text string"
    stored = spark.read.parquet(f"{odd}/conversations.parquet").select(*[F.col(c.split()[0]).cast(c.split()[1]) for c in schema.split(", ")])
    for frame in (spark.createDataFrame(turns, schema), stored):
        expected = defaultdict(list)
        for r in frame.collect():
            expected[r.conv_id].append((-1 if r.turn is None else r.turn, r.role or "", r.text or ""))
        rows = chat.chat_report(frame).collect()
        assert len(rows) == len(expected)
        for r in rows:
            conversation = sorted(expected[r.conv_id])
            whole = "".join(f"{role}\n{text}\n" for _, role, text in conversation)
            trained = "".join(text for _, role, text in conversation if role == "assistant")
            assert (r.n_turns, r.turns_sha256) == (len(conversation), hashlib.sha256(whole.encode()).hexdigest())
            assert (r.loss_chars, r.loss_sha256) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())
