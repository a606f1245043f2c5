"""Text operators that learn: exact counts, probabilities that add up, and accuracy on held-out rows."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dossier.llm import language_id, language_model, toxicity

WORDS = {
    "en": "the and of to in that with have this from they were been which their would there".split(),
    "de": "der und die nicht mit ein auf sich auch werden nach eine über können zwischen".split(),
    "ru": "и в не на что этот быть как который для человек год время рука".split(),
}


@pytest.fixture(scope="module")
def languages(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(WORDS[lang], k=12)), lang) for i, lang in enumerate(sorted(WORDS) * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").cache()
    return docs, language_id.train(docs.filter("doc_id % 5 > 0"), "text", "lang")


def test_held_out_languages_are_right(languages):
    docs, model = languages
    found = language_id.label_languages(docs.filter("doc_id % 5 = 0"), model).join(docs, "doc_id")
    assert found.filter("lang_pred = lang").count() == found.count() == 60


def test_mixed_text_is_cut_where_the_language_changes(spark, languages):
    parts = [" ".join(WORDS[lang]) for lang in ("en", "de", "ru")]
    row = language_id.label_languages(spark.createDataFrame([(1, " ".join(parts))], "doc_id long, text string"), languages[1]).first()
    assert [span.lang for span in row.spans] == ["en", "de", "ru"]
    assert abs(row.spans[1].start - len(parts[0]) - 1) < 12
    assert row.spans[2].start == len(parts[0]) + len(parts[1]) + 2


def test_viterbi_finds_the_best_of_all_labellings():
    rng = np.random.default_rng(2)
    scores = rng.normal(size=(6, 3)).astype(np.float32) * 2
    doc = np.array([0, 0, 0, 0, 2, 2])

    def value(labels):
        return sum(scores[i, x] for i, x in enumerate(labels)) - 1.5 * sum(
            labels[i] != labels[i - 1] and doc[i] == doc[i - 1] for i in range(1, 6)
        )

    best = max((value(labels), tuple(labels)) for labels in np.ndindex(*[3] * 6))
    assert tuple(language_id.viterbi(scores, doc, 1.5)) == best[1]


def test_word_frequency_score_is_exact(spark):
    rng = random.Random(3)
    docs = {i: " ".join(rng.choices(["a", "B", "b", "ç", f"w{i}"], k=i % 9)) for i in range(60)}
    frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    seen = Counter(word for i, text in docs.items() if i % 7 != 2 for word in [*text.lower().split(), ""])
    total, distinct = sum(seen.values()), len(seen)
    # A large least share leaves most words to the join, a small one none.
    for share in (0.05, 3e-7):
        for row in language_model.score_texts(frame, F.col("doc_id") % 7 != 2, least_share=share).collect():
            own = [*docs[row.doc_id].lower().split(), ""]
            assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in seen for w in own), total)
            expected = sum(math.log10((seen[w] + 1) / (total + distinct + 1)) for w in own)
            assert row.base_score == pytest.approx(expected)


@pytest.mark.parametrize("least", [1, 3])
def test_next_byte_probabilities_add_up_to_one(least):
    rng = random.Random(4)
    corpus = [" ".join(rng.choices(WORDS["en"], k=8)).encode() for _ in range(60)]
    levels = []
    for length in range(4):
        keys, counts = np.unique(language_model.suffix(language_model.grams(corpus, 3), length + 1), return_counts=True)
        levels.append((keys[counts >= least], counts[counts >= least]))
    trie = language_model.ContextTrie(levels)
    for context in (b"the", b"hat", b"zzz", b"zth", b"\xff\xff\xff"):
        packed = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], np.uint64)
        assert np.exp(trie.log_probabilities(packed)).sum() == pytest.approx(1, abs=0.01)


@pytest.mark.parametrize("most_frequent", [0, 20, 1 << 20])
def test_rare_byte_strings_count_however_large_the_corpus(spark, most_frequent):
    rng = random.Random(8)
    docs = {i: " ".join(rng.choices(WORDS["en"] + WORDS["ru"], k=i % 12)) for i in range(100)} | {100: "zyxwvut", 101: "zyxwvuq"}
    corpus = [text.encode() for i, text in docs.items() if i % 7]
    levels = [
        np.unique(language_model.suffix(language_model.grams(corpus, 5), length + 1), return_counts=True) for length in range(6)
    ]
    trie = language_model.ContextTrie(levels)
    frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    # A large least share must not make the model smaller.
    found = language_model.score_texts(frame, F.col("doc_id") % 7 != 0, least_share=0.01, most_frequent=most_frequent)
    for row in found.collect():
        expected = trie.log_probabilities(language_model.grams([docs[row.doc_id].encode()], 5)).sum() / math.log(10)
        assert row.score == pytest.approx(expected, rel=1e-5)


def test_text_like_the_training_text_is_likelier(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(WORDS["en"], k=10))) for i in range(200)]
    rows.append((1001, "".join(rng.choices("qxzjkvw ", k=len(rows[7][1])))))
    found = {r.doc_id: r.score for r in language_model.score_texts(
        spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 7 != 0).collect()}
    assert found[1001] < 2 * found[7] < 0


def test_toxic_sentences_are_found_from_document_labels(spark):
    # Made-up insults.
    rng = random.Random(6)
    insults = ["you grobnik", "what a snarfel", "vile plurgs"]
    rows = []
    for i in range(600):
        sentences = [" ".join(rng.choices(WORDS["en"], k=7)) for _ in range(6)]
        if i % 4 == 0:
            sentences.insert(rng.randrange(6), f"{rng.choice(WORDS['en'])} {rng.choice(insults)}")
        rows.append((i, ". ".join(sentences) + ".", int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.drop("toxic"), docs.filter("doc_id % 5 > 0").select("doc_id", "toxic"), "toxic")
    for row in toxicity.score_sentences(docs.filter("doc_id % 5 = 0"), model).collect():
        text, toxic = rows[row.doc_id][1:]
        assert (row.score >= 0.5) == bool(toxic)
        assert all(any(word in text[s.start:s.end] for word in insults) for s in row.offending)
        assert len(row.offending) == toxic
