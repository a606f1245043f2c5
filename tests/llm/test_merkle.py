"""Merkle fingerprints: equality, likeness and places of edits."""

import random

from pyspark.sql import functions as F

from dossier.llm import merkle


def test_roots_are_equal_exactly_for_equal_texts(spark):
    texts = ["", " ", "\n", "\n\n", "a", "a ", "a\n", "a b", "a  b", "a\nb", "a\n\nb", "a. b", "a.b", "é" * 5000, "x " * 9000]
    rows = spark.createDataFrame([(text,) for text in [*texts, *texts, None]], "text string")
    found = rows.select("text", merkle.fingerprint(F.col("text")).alias("tree")).collect()
    by_text = {}
    for row in found:
        by_text.setdefault(row.text or "", set()).add(row.tree[:64])
    assert all(len(roots) == 1 for roots in by_text.values())
    assert len(set.union(*by_text.values())) == len(texts)


def test_edited_paragraphs_are_located(spark):
    rng = random.Random(4)
    cases = []
    for _ in range(60):
        before = [f"{rng.choice('abc')} line {rng.randrange(4)}." for _ in range(rng.randrange(1, 12))]
        first = rng.randrange(len(before))
        end = rng.randint(first, len(before))
        after = before[:first] + [f"new {i}" for i in range(rng.randrange(3))] + before[end:]
        cases.append((before, after))
    rows = spark.createDataFrame([("\n".join(x) + "\n", "\n".join(y) + "\n") for x, y in cases], "old string, new string")
    trees = rows.select("old", "new", *[merkle.fingerprint(F.col(c)).alias(f"{c}_tree") for c in ("old", "new")])
    for row in trees.withColumn("edit", merkle.edited_paragraphs(F.col("old_tree"), F.col("new_tree"))).collect():
        old, new = row.old.split("\n"), row.new.split("\n")
        if row.old == row.new:
            assert row.edit is None
            continue
        first, old_end, new_end = row.edit
        assert old[:first] == new[:first] and old[old_end:] == new[new_end:]
        assert old[first:old_end] != new[first:new_end]
        # Nothing more could be left out at either side.
        replaced, by = old[first:old_end], new[first:new_end]
        assert not replaced or not by or (replaced[0] != by[0] and replaced[-1] != by[-1])


def test_likeness_follows_the_share_of_equal_text(spark):
    rng = random.Random(5)
    words = [f"word{rng.randrange(5000)}" for _ in range(400)]
    texts = [" ".join(words[:keep] + [f"other{i}" for i in range(400 - keep)]) for keep in (400, 300, 200, 100, 0)]
    rows = spark.createDataFrame([(i, texts[0], text, "x") for i, text in enumerate(texts)], "id int, text string, edited string, id2 string")
    found = merkle.compare_versions(rows, "text", {"edited": "edited"}).orderBy("id").collect()
    near = [row.near_edited for row in found]
    assert near[0] == 1 and near[4] == 0 and all(abs(x - keep) < 0.05 for x, keep in zip(near, (1, 0.75, 0.5, 0.25, 0)))
    assert merkle.compare_versions(rows.limit(0), "text", {"edited": "edited"}).count() == 0


def test_fingerprints_need_no_python_workers(spark):
    rows = spark.createDataFrame([("a", "b")], "text string, edited string")
    plan = merkle.compare_versions(rows, "text", {"edited": "edited"})._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
