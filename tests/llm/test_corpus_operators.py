"""Token files, packing, near duplicates, benchmark leaks and language-model scores."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from starmart.llm import context_coder, decontaminate, markov_model, packing, simhash, token_files
from starmart.llm.tokens import TokenEncoder, default_tokenizer


@pytest.fixture(scope="module")
def token_ids(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer())
    tokenizer.encode_special_tokens = True
    return {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 2] for i, t in texts.items()}


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_coder_round_trip_and_damage():
    rng = np.random.default_rng(0)
    for n in (0, 1, 2, 63, 64, 129, 5000, context_coder.BLOCK + 7):
        for size in (1, 3, 50_000):
            ids = np.minimum(rng.integers(0, size, n), rng.integers(0, size, n)).astype(np.uint32)
            assert np.array_equal(context_coder.expand_ids(context_coder.compress_ids(ids)), ids)
    repeated = np.tile(np.arange(50, dtype=np.uint32), 2000)
    data = context_coder.compress_ids(repeated)
    assert len(data) < len(repeated) / 2
    # deliberately corrupted for the test
    with pytest.raises(ValueError):
        context_coder.expand_ids(data[:5000] + bytes([data[5000] ^ 255]) + data[5001:])


def test_coder_reads_blocks_with_any_number_of_lanes(monkeypatch):
    ids = np.random.default_rng(1).integers(0, 900, 200_000).astype(np.uint32)
    usual = context_coder.compress_ids(ids)
    monkeypatch.setattr(context_coder, "_lanes", lambda n: 500)
    other = context_coder.compress_ids(ids)
    monkeypatch.undo()
    assert other != usual and np.array_equal(context_coder.expand_ids(other), ids)


def test_encoder_equals_the_library_on_odd_text():
    encoder = TokenEncoder(default_tokenizer(), max_pieces=3)
    for text in ["", " ", "\n\n a", "a\x1cb", "x  　 y<|endoftext|>z", "It's  1234 naïve,co-op. Ÿ", "don't. 'S"]:
        assert encoder.encode([text])[0].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_encoder_equals_the_library_on_mixed_texts():
    encoder, rng = TokenEncoder(default_tokenizer(), max_pieces=500), random.Random(4)
    parts = ["a", "THE", "don", "'s", "'ll", "'", "\u2019", " ", "  ", "\n", "\t", "\r\n", "\xa0", "\u2003", "\x85", ",", "...", "12"]
    parts += ["\xe9", "\xd7", "\u0436", "\u0440", "\u03c9", "\u0483", "\u0301", "\u4e2d", "\U0001d4b3", "\xb2", "\x00", "\x1c"]
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(5000))]
    for size in (1, 7, 1000):
        for i in range(0, len(texts), size):
            some = texts[i : i + size]
            ids = [e.ids for e in encoder.tokenizer.encode_batch([t or "" for t in some], add_special_tokens=False)]
            flat, lengths = encoder.encode(some)
            assert lengths.tolist() == [len(i) for i in ids] and flat.tolist() == [x for i in ids for x in i]


def test_encoder_asks_once_for_a_word_whatever_mark_follows():
    encoder = TokenEncoder(default_tokenizer())
    encoder.encode(["so gar\xe7on, gar\xe7on. gar\xe7on; gar\xe7on! gar\xe7on?\ngar\xe7on"])
    assert sum("gar\xe7on".encode() in bytes(piece) for piece in encoder.pieces) == 2  # with and without a blank


def test_encoder_leaves_the_splitting_to_other_tokenizers(tmp_path):
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_file(default_tokenizer())
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "other.json"))
    flat, lengths = TokenEncoder(str(tmp_path / "other.json")).encode(["one two", None, "three, four"], end_id=2)
    expected = [[*tokenizer.encode(t, add_special_tokens=False).ids, 2] for t in ("one two", "", "three, four")]
    assert lengths.tolist() == [len(e) for e in expected] and flat.tolist() == [i for e in expected for i in e]


def test_token_files(spark, odd_documents, token_ids, tmp_path):
    docs = odd_documents.dropDuplicates(["doc_id"]).where("doc_id is not null")
    token_files.write_token_files(docs, str(tmp_path / "files"))
    start = 0
    for r in token_files.token_index(spark, str(tmp_path / "files")).orderBy("doc_id").collect():
        ids = token_ids[r.doc_id]
        assert tuple(r)[1:] == (start, len(ids), crc(ids))
        start += len(ids)
    stored = token_files.read_token_files(spark, str(tmp_path / "files"))
    assert {r.doc_id: r.ids for r in stored.collect()} == token_ids


def test_plans_use_every_piece_and_fit():
    rng = random.Random(1)
    for _ in range(300):
        capacity = rng.choice([10, 20, 64])
        counts = {n: rng.randint(1, 6) for n in rng.sample(range(1, capacity + 1), 5)}
        plan = packing.plan_bins(counts, capacity)
        used = Counter()
        for filling, times in plan:
            assert sum(filling) <= capacity and times > 0
            used.update({n: filling.count(n) * times for n in set(filling)})
        assert used == counts and sum(t for _, t in plan) >= packing.fewest_bins(counts, capacity)
    # best fit needs four bins here, bin completion finds the three perfect ones
    assert sum(t for _, t in packing.plan_bins({6: 1, 5: 2, 4: 2, 3: 2}, 10)) == 3


def test_packed_documents_hold_all_tokens(odd_documents, token_ids):
    docs = odd_documents.dropDuplicates(["doc_id"]).where("doc_id is not null")
    packed = packing.pack_documents(docs, keep_ids=True).cache()
    rows = packed.collect()
    whole = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(whole.setdefault(r.doc_id, [])) and r.ids_crc32 == crc(r.ids)
        assert r.length == 1024 or r.piece == 0
        whole[r.doc_id] += r.ids
    assert whole == token_ids
    sequences = {r.sequence_id: r.ids for r in packing.training_sequences(packed).collect()}
    for r in rows:
        assert sequences[r.sequence_id][r.offset : r.offset + r.length] == r.ids
    assert sum(map(len, sequences.values())) == sum(map(len, token_ids.values()))


def groups(prints):
    """Components of fingerprints at most two bits apart, by comparing all pairs."""
    parent = {i: i for i in prints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = list(prints)
    for k, a in enumerate(ids):
        for b in ids[:k]:
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: root(i) for i in ids}


def test_fingerprints_and_groups(odd_documents, texts):
    some = {i: t for i, t in texts.items() if i % 3 == 0}
    prints = {}
    for i, text in some.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    expected = groups(prints)
    for r in simhash.near_duplicate_report(odd_documents.where("doc_id % 3 = 0")).collect():
        assert (r.fingerprint, r.component_id) == (f"{prints[r.doc_id]:016x}", expected[r.doc_id])


def test_no_link_is_lost_in_dense_groups(spark, monkeypatch):
    rng = random.Random(1)
    prints = {0}
    for centre in [rng.getrandbits(64) for _ in range(8)]:
        for _ in range(50):
            value = centre
            for _ in range(rng.randint(0, 5)):
                value ^= 1 << rng.choice([1, 5, 9, 20, 33, 40, 62, 63])
            prints.add(value)
    prints = dict(enumerate(prints))
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in prints.items()]
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, words: docs)
    found = simhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, fingerprint long"))
    assert {r.doc_id: r.component_id for r in found.collect()} == groups(prints)


def test_one_row_of_each_group_stays(odd_documents):
    kept = simhash.keep_one_per_group(odd_documents)
    ids = [r.doc_id for r in kept.select("doc_id").collect() if r.doc_id is not None]
    named = simhash.near_duplicate_groups(odd_documents).where("component_id is not null").select("component_id").distinct()
    assert kept.columns == odd_documents.columns and sorted(ids) == sorted(r[0] for r in named.collect())


def test_different_texts_with_one_id_all_stay(spark):
    # made-up texts: ids are repeated or missing
    cats, dogs, birds = "the cat sat on the mat all day", "a dog ran over to the old mill", "two birds sang of spring and rain"
    rows = [(1, cats), (1, dogs), (1, dogs), (2, dogs), (2, birds), (None, birds), (None, cats + " " + dogs), (None, cats + " " + dogs)]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted(
        [(1, cats), (1, dogs), (2, birds), (0, cats + " " + dogs)]
    )
    assert simhash.keep_one_per_group(kept.limit(0)).collect() == []


def test_copied_and_edited_items_are_found(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(5000)]
    items = [rng.choices(words, k=30) for _ in range(20)]

    def around(passage):
        return " ".join(rng.choices(words, k=200) + passage + rng.choices(words, k=50))

    edited = list(items[1])
    edited[7], edited[20:21] = "new", ["two", "words"]
    docs = [(0, around(items[0])), (1, around(edited)), (2, around([])), (3, around(items[2][:12])), (4, None), (5, "")]
    docs += [(6, around(items[0]))] * 2
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(98, None), (99, "w1 w2")], "item_id long, text string")
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = decontaminate.contaminated(frame, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 0), (1, 1), (6, 0), (6, 0)]
    assert all((r.first_word, r.last_word) == (200, 229) and r.score == 1 for r in found if r.item_id == 0)
    assert sorted(r.doc_id for r in decontaminate.without_contaminated(frame, benchmark).collect()) == [2, 3, 4, 5]


def test_evenly_edited_copies_are_found(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(5000)]
    item = rng.sample(words, 20)
    replaced = ["new" if i % 6 == 5 else w for i, w in enumerate(item)]
    added = [x for i, w in enumerate(item) for x in ([w, "new"] if i % 2 else [w])]
    docs = [(i, " ".join(rng.choices(words, k=100) + x + rng.choices(words, k=50))) for i, x in enumerate([replaced, added])]
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = decontaminate.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.score) for r in found) == [(0, 7, 0.775), (1, 7, 0.775)]


def test_short_items_and_scripts_without_blanks(spark):
    # made-up questions: short ones count when whole, a long Chinese one also when edited
    items = [(1, "Who wrote Faust?"), (2, "谁写了红楼梦？"), (3, "中国最长的河流叫什么名字？"), (4, "Faust"), (5, "?"), (6, "who wrote faust")]
    docs = [(1, "He asked: who wrote\nFaust, and when"), (2, "Who wrote it"), (3, "有人问谁写了红楼梦。"), (4, "谁写了西游记"), (5, "请问中国最长的江流叫什么名字呢"), (6, "who wrote")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = {(r.doc_id, r.item_id): (r.score, r.first_word, r.last_word) for r in decontaminate.contaminated(frame, benchmark).collect()}
    assert found.pop((5, 3))[1:] == (2, 13)
    assert found == {(1, 1): (1, 2, 4), (1, 6): (1, 2, 4), (1, 4): (1, 4, 4), (3, 2): (1, 3, 8)}
    # the item of one word is reported, yet removes nothing
    assert sorted(r.doc_id for r in decontaminate.without_contaminated(frame, benchmark).collect()) == [2, 4, 6]


def test_no_alignment_is_passed_over(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(40)]
    items = {i: rng.choices(words, k=rng.randint(8, 30)) for i in range(20)}
    texts = {}
    for doc in range(200):
        # a copy with words replaced, added and left out at random
        rate, copy = rng.uniform(0, 0.5), []
        for w in items[rng.randrange(20)]:
            copy += [w] if rng.random() > rate else rng.choice([["x"], [w, "x"], []])
        texts[doc] = rng.choices(words, k=rng.randrange(90)) + copy + rng.choices(words, k=rng.randrange(90))
    expected = {}
    for doc, text in texts.items():
        for i, item in items.items():
            score = decontaminate.align(np.array(item), np.array(text))[0] / (2 * len(item))
            if score >= decontaminate.MIN_SCORE:
                expected[doc, i] = score
    frames = [
        spark.createDataFrame([(i, " ".join(x)) for i, x in rows.items()], f"{name} long, text string")
        for name, rows in (("doc_id", texts), ("item_id", items))
    ]
    assert {(r.doc_id, r.item_id): r.score for r in decontaminate.contaminated(*frames).collect()} == expected
    assert len(expected) > 50


def test_one_word_items_and_repeated_ids(spark):
    # made-up texts: two share an id, one of which holds the item
    docs = [(1, "yes or no", 1), (1, "a question about the longest river of all, says he", 2), (None, "yes", 3), (None, None, 4)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, content int")
    benchmark = spark.createDataFrame([(1, "yes"), (2, "the longest river of all"), (None, "or no")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.contaminated(frame, benchmark).collect()}
    assert found == {(1, 1), (1, 2), (1, None), (None, 1)}
    kept = decontaminate.without_contaminated(frame, benchmark)
    assert kept.columns == frame.columns and sorted(r.content for r in kept.collect()) == [1, 3, 4]
    assert decontaminate.without_contaminated(frame, benchmark.limit(0)).count() == 4
    assert decontaminate.contaminated(frame.limit(0), benchmark).collect() == []


def test_likelihood_equals_a_sum_over_all_state_paths():
    rng = np.random.default_rng(3)
    states, classes = markov_model.STATES, markov_model.CLASSES + 1
    move = rng.dirichlet(np.ones(states), states)
    model = markov_model.Model(rng.dirichlet(np.ones(states)), move, rng.dirichlet(np.ones(classes), states).T, np.ones(classes))
    sequence, long = np.array([5, 1, classes - 1]), np.array([7])
    paths = np.einsum("a,a,ab,b,bc,c->", model.start, model.emit[5], move, model.emit[1], move, model.emit[-1])
    found = markov_model.log_likelihoods(model, np.concatenate([long, sequence]), np.array([1, 3]))
    assert np.allclose(found, [math.log10(model.start @ model.emit[7]), math.log10(paths)])


def test_model_beats_word_counts_on_held_out_texts(odd_documents, texts):
    docs = odd_documents.dropDuplicates(["doc_id"]).where("doc_id is not null")
    rows = markov_model.score_documents(docs.withColumn("held_out", F.col("doc_id") % 7 == 2)).collect()
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)), "\n"] for i, t in texts.items()}
    counts = Counter(w for i, t in tokens.items() if i % 7 != 2 for w in t)
    total = sum(counts.values())
    for r in rows:
        words = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words), rel_tol=1e-9)
    held_out = [r for r in rows if r.held_out]
    assert len(rows) == len(texts) and sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
