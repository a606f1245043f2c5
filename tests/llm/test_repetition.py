"""Periodic runs against a search of every period at every place."""

import random

from dossier.llm import queries, repetition


def every_run(words, least_length):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = [i + period < len(words) and words[i] == words[i + period] for i in range(len(words))]
        start = 0
        while start < len(words):
            end = start
            while same[end]:
                end += 1
            if end - start + period >= max(least_length, 2 * period) and end > start:
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def made_up_texts():
    """Few different words, many of them with a periodic end."""
    rng = random.Random(3)
    texts = ["", " \t\n", "a", "a " * 40, "a b " * 5 + "a", "a b a b " * 6, None]
    for _ in range(150):
        words = [f"w{rng.randrange(rng.choice([1, 2, 3, 30]))}" for _ in range(rng.choice([3, 12, 40, 90]))]
        start = rng.randrange(len(words))
        period = rng.randint(1, 9)
        if rng.random() < 0.5:
            words = [word if i < start else words[start + (i - start) % period] for i, word in enumerate(words)]
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    return texts


def test_runs_are_those_of_every_period(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    for least_length in (2, 12):
        found = {row.doc_id: row for row in repetition.periodic_runs(docs, least_length=least_length).collect()}
        assert len(found) == len(texts)
        for doc_id, text in enumerate(texts):
            words = [word.decode() for word in (text or "").encode().split()]
            runs = every_run(words, least_length)
            assert [(r.start, r.period, r.length) for r in found[doc_id].runs] == runs
            repeats = {i for start, period, length in runs for i in range(start + period, start + length)}
            assert found[doc_id].collapsed == " ".join(w for i, w in enumerate(words) if i not in repeats)


def test_a_long_text_of_one_word_is_one_run():
    runs, collapsed = repetition.runs_of_texts([b"la " * 100_000 + b"end"], 12)
    assert runs == [[{"start": 0, "length": 100_000, "period": 1}]] and collapsed == [b"la end"]


def test_digests_name_the_longest_run(spark):
    rows = [(1, "x " + "a b c " * 5 + "y " + "d " * 15), (2, "a b"), (None, None), (1, "a b")]
    found = queries.run_digests(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    by_runs = sorted((row.n_runs, row.start, row.length, row.period, row.exponent_milli) for row in found if row.n_runs)
    assert by_runs == [(2, 1, 15, 3, 5000)]
    assert all(row.start is None and row.collapsed_sha256 for row in found if not row.n_runs)
    assert len({row.collapsed_sha256 for row in found}) == 3


def test_empty_table_and_extra_columns(spark):
    docs = spark.createDataFrame([("7", "a " * 12, 1, "z")], "doc_id string, text string, runs int, id string")
    assert [r.runs[0].length for r in repetition.periodic_runs(docs).collect()] == [12]
    assert repetition.periodic_runs(docs.limit(0)).count() == 0
