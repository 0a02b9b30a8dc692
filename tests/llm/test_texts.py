"""Token, language, packing and near-duplicate operators on small texts that the tests build."""

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from partylink.llm.language_id import UNDETERMINED, PieceLattice, identify_languages, learn_languages
from partylink.llm.near_duplicates import near_duplicates
from partylink.llm.packing import pack, pack_documents, text_bytes
from partylink.llm.piece_counts import MARK, PieceCounter, count_pieces, read_pieces
from partylink.llm.site_quality import good_rows, judge_quality
from partylink.llm.trie_bpe import encode_documents

SCHEMA = "doc_id long, text string, lang string, source string, score double, node string, n_chars long"
ODD = [None, "", " \n", "a", "Don't we'll  I'M", "İΣΑΣ é é", "你好 123 4a5 🙂", "x" * 5000,
       "<|endoftext|>x<|startoftext|> y", "\x1c a\x1fb \x85 c　d", "</w> a</w>b", "same words here", "same words here"]


def frame(spark, texts, lang="en"):
    return spark.createDataFrame([(i, t, lang, None, None, None, None) for i, t in enumerate(texts)], SCHEMA)


def noise(seed, count, letters="abc' 1.é<>/w\n|ß𒀀"):
    rng = random.Random(seed)
    return ["".join(rng.choice(letters) for _ in range(150)) for _ in range(count)]


def test_encoding_equals_the_tokenizer_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.no_padding()
    library.no_truncation()
    texts = ODD + noise(1, 200)
    rows = {r.doc_id: r for r in encode_documents(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (rows[i].ids, rows[i].decoded) == (ids, library.decode(ids, skip_special_tokens=False))


def test_piece_counts_equal_a_unigram_tokenizer(spark):
    from tokenizers import Tokenizer, models

    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    entries = [("<unk>", min(pieces.values())), *pieces.items(), *((f"<0x{i:02X}>", 0.0) for i in range(256))]
    library = Tokenizer(models.Unigram(entries, 0, True))
    texts = ODD + noise(2, 200)
    rows = {r.doc_id: r.n_tokens for r in count_pieces(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert rows[i] == (len(library.encode(MARK + text.replace(" ", MARK)).ids) if text else 0)


def test_ties_go_to_the_longer_piece():
    assert PieceCounter({"a": -1.0, "b": -1.0, "ab": -2.0}).count("ab") == 1


def test_languages_of_unseen_texts(spark):
    # Made up for the test: word lists of two languages.
    words = {"en": "the and of water house with green that".split(), "de": "der und von wasser haus mit grün dass".split()}
    rng = random.Random(3)
    text = lambda lang: " ".join(rng.choice(words[lang]) for _ in range(30))
    docs = frame(spark, [text("en") for _ in range(20)]).union(frame(spark, [text("de") for _ in range(20)], "de"))
    asked = frame(spark, [text("en"), text("de"), None, "12 ²", "z" * 300])
    got = {r.row.doc_id: r for r in identify_languages(asked, learn_languages(docs)).collect()}
    assert [got[i].lang_pred for i in range(4)] == ["en", "de", UNDETERMINED, UNDETERMINED]
    assert got[2].score == 0 and got[0].score > 0.9 and 0 <= got[4].score <= 1
    nothing = identify_languages(asked, learn_languages(docs.limit(0))).collect()
    assert {r.lang_pred for r in nothing} == {UNDETERMINED} and len(nothing) == 5


def test_long_pieces_take_part():
    pieces = PieceLattice(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    number = pieces.pieces.index(MARK + "international")
    assert pieces.find([MARK + "international"])[0, 14][0] == number


def components_by_all_pairs(texts, words, percent):
    sets = []
    for text in texts:
        found = re.findall("[^\x20\x09-\x0D]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))
        size = min(words, len(found))
        sets.append({tuple(found[i:i + size]) for i in range(len(found) - size + 1)} if found else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return {i: (len(s), label[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("words,percent", [(3, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(spark, words, percent):
    rng = random.Random(4)
    base = [f"w{rng.randrange(900)}" for _ in range(120)]
    texts = list(ODD)
    for _ in range(150):  # one family whose members differ from each other by more or less than the limit
        copy = list(base)
        for _ in range(rng.randrange(8)):
            copy[rng.randrange(120)] = f"v{rng.randrange(10**6)}"
        texts.append(" ".join(copy))
    rows = near_duplicates(frame(spark, texts), words=words, percent=percent).collect()
    expected = components_by_all_pairs(texts, words, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    assert near_duplicates(frame(spark, texts).limit(0)).count() == 0


def test_rows_without_id_keep_their_near_duplicates(spark):
    words = [f"w{i}" for i in range(100)]
    text, near, other = " ".join(words), " ".join([*words[:-1], "v"]), " ".join(reversed(words))
    rows = [(None, text), (5, text), (5, text), (3, near), (None, near), (None, other), (None, other), (None, "")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0)] * 3 + [(0, 3)] * 2 + [(3, 3), (5, 3), (5, 3)]
    assert sorted((r.doc_id or 0, r.n_shingles) for r in found if r.kept) == [(0, 0), (0, 96), (3, 96)]


def test_packing_places_every_position_once(spark):
    docs = frame(spark, [*ODD, "long " * 20_000, *("y" * n for n in range(1, 3000, 37))])
    rows = pack_documents(docs, text_bytes()).collect()
    parts, sequences = {}, {}
    for r in rows:
        parts.setdefault(r.doc_id, []).append((r.start, r.length))
        sequences.setdefault((r.sequence_id, r.sequence_length), []).append((r.position, r.length))
    sizes = {r.doc_id: len((r.text or "").encode()) + 1 for r in docs.select("doc_id", "text").collect()}
    for spans, size in [*((parts[i], n) for i, n in sizes.items()), *((s, None) for s in sequences.values())]:
        at = 0
        for start, length in sorted(spans):
            assert start == at
            at += length
        assert size is None or at == size
    assert all(sum(n for _, n in spans) <= size for (_, size), spans in sequences.items())
    assert pack_documents(docs.limit(0), text_bytes()).count() == 0


def test_packing_shrinks_sequences_and_fills_them():
    places, sizes = pack([60, 40, 30, 70, 10], (50, 100, 200))
    assert sum(sizes) <= 250 and len(places) == 5
    assert pack([3], (4, 8))[1] == [4]


def test_quality_learns_and_keeps_every_row(spark):
    rng = random.Random(5)
    text = lambda bad: " ".join(rng.choice(["calm", "river", "stone", "walks"]) for _ in range(40)) + (" BUY!! NOW!!" * 10 if bad else "")
    docs = frame(spark, [text(i % 3 == 0) for i in range(300)] + [None, ""])
    labels = spark.createDataFrame([(i, int(i % 3 != 0), 0) for i in range(0, 300, 2)] + [(None, 1, 0), (7, None, 0)],
                                   "doc_id long, quality int, toxic int")
    rows = {r.row.doc_id: r for r in judge_quality(docs, labels).collect()}
    assert len(rows) == 302
    assert sum(rows[i].kept == (i % 3 != 0) for i in range(1, 300, 2)) >= 148
    assert judge_quality(docs, labels.limit(0)).where(F.col("score").isNull()).count() == 0
    assert judge_quality(docs.limit(0), labels).count() == 0


def test_long_runs_of_letters_count_every_segmentation():
    import math
    import os

    import numpy as np

    from partylink.llm.language_id import UNKNOWN, PieceLattice
    from partylink.llm.piece_counts import MARK

    lattice = PieceLattice(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    number = {p: i for i, p in enumerate(lattice.pieces)}
    weights = lattice.start[:, None]
    word = "".join("donaudampfschiff"[i * i % 16] for i in range(100))
    marked, ways = MARK + word, [1.0]
    for end in range(1, len(marked) + 1):
        # Scaled by 1000 a character, so that nothing falls below what a float can hold.
        ways.append(sum(ways[start] * 1000.0 ** (end - start) * max(
            weights[number.get(marked[start:end], -1), 0], UNKNOWN if end - start == 1 else 0) for start in range(end)))
    want = math.log(ways[-1]) - len(marked) * math.log(1000)
    assert np.allclose(lattice.long_likelihood(word, weights), want)
    short, long = lattice.expected_counts({word[:20]: 2}), np.zeros(len(lattice.pieces) + 1)
    lattice.add_long(word[:20], 2, long)
    assert np.allclose(short, long[:-1])


def test_remembered_words_outlive_others_and_long_ones_go():
    from partylink.llm.texts import Remembered

    known = Remembered(most=10)
    for i in range(20):
        words = {"often", "x" * 1000, *(f"{i}-{j}" for j in range(5))}
        new = known.unknown(words)
        assert ("often" in new) == (i == 0) and "x" * 1000 in new
        known.update(dict.fromkeys(new, i))
        assert all(w in known for w in words)
    assert len(known) + len(known.older) < 30


def test_long_documents_with_one_id_fill_sequences_of_their_own(spark):
    from partylink.llm.packing import pack_documents

    docs = spark.createDataFrame([(1, 40), (1, 40), (None, 25), (None, 25)], "doc_id long, size long")
    packed = pack_documents(docs, F.col("size"), lengths=(5, 10)).collect()
    assert sum(r.length for r in packed) == 130
    for name in {r.sequence_id for r in packed}:
        parts = sorted((r.position, r.length) for r in packed if r.sequence_id == name)
        assert all(a + n <= b for (a, n), (b, _) in zip(parts, parts[1:]))


def test_a_documents_own_label_does_not_count_for_it(spark):
    from partylink.llm.site_quality import judge_quality

    # Made up for the test: equal texts, so only the record of the site tells them apart.
    docs = spark.createDataFrame([(i, "same words", f"s{i // 2}", "en") for i in range(60)],
                                 "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(60)], "doc_id long, quality int, toxic int")
    flipped = labels.withColumn("quality", F.when(F.col("doc_id") == 4, 0).otherwise(F.col("quality")))

    def of_own_site(known):
        found = judge_quality(docs, known, row=F.struct("doc_id")).where("row.doc_id = 4").first()
        return found.site_score - found.evidence

    assert abs(of_own_site(labels) - of_own_site(flipped)) < 0.03


def test_good_rows_are_those_kept_and_found_without_shuffling_texts(spark):
    # Made up for the test: two kinds of texts in small sections, where a document's own label can change its verdict.
    rng = random.Random(5)
    words = {1: "river stone garden letter morning window".split(), 0: "win cash click free prize now".split()}
    mixed = lambda i: " ".join(rng.choice(words[rng.random() < (0.35 + 0.3 * (i % 2))]) for _ in range(12))
    docs = spark.createDataFrame([(i if i % 9 else None, mixed(i), None if i % 7 == 0 else f"s{i % 40}", "en") for i in range(400)],
                                 "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(400)], "doc_id long, quality int, toxic int")
    expected = judge_quality(docs, labels).where("kept").select("row.*")
    found = good_rows(docs, labels)
    assert 0 < found.count() < 400
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "hashpartitioning" not in plan
