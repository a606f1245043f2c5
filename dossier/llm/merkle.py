"""Merkle fingerprints of texts: equal roots mean equal texts, differing branches show where they were edited.

A text is cut into sections (up to a blank line), these into paragraphs
(lines) and these into phrases: at most four words, ending early at a
punctuation mark.  Each phrase has a digest, and each node above it the digest
of its children's.  Nothing is left out, white space included.

A fingerprint is one string: the root's digest, then ``;`` and a digest for each
section, ``/`` and a digest for each of its paragraphs, ``.`` and a digest for
each phrase.  Digests below the root are cut to eight digits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AFTER_SECTION = r"(?<=\n\n)"
AFTER_PARAGRAPH = r"(?<=\n)"
PHRASE = r"(?:\S*[^\s.,;:!?]\s+){0,3}\S+\s*|\s+"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def _node(children: Column, mark: str) -> Column:
    """The digest over ``children`` and the text of their branch."""
    return _once(
        F.sha2(F.array_join(children["digest"], ""), 256),
        lambda digest: F.struct(
            digest.alias("digest"),
            F.concat(F.lit(mark), F.left(digest, F.lit(8)), F.array_join(children["branch"], "")).alias("branch"),
        ),
    )


def _phrases(paragraph: Column) -> Column:
    def leaf(phrase: Column) -> Column:
        return _once(F.sha2(phrase, 256), lambda digest: F.struct(
            digest.alias("digest"), F.concat(F.lit("."), F.left(digest, F.lit(8))).alias("branch")
        ))

    return F.transform(F.regexp_extract_all(paragraph, F.lit(PHRASE), F.lit(0)), leaf)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; a null text has that of an empty one."""

    def paragraphs(section: Column) -> Column:
        return F.transform(F.split(section, AFTER_PARAGRAPH), lambda p: _once(_phrases(p), lambda c: _node(c, "/")))

    sections = F.transform(
        F.split(F.coalesce(text, F.lit("")), AFTER_SECTION), lambda s: _once(paragraphs(s), lambda c: _node(c, ";"))
    )
    return _once(sections, lambda found: F.concat(
        F.sha2(F.array_join(found["digest"], ""), 256), F.array_join(found["branch"], "")
    ))


def likeness(one: Column, other: Column) -> Column:
    """Share of the tree nodes of the larger fingerprint that the other one has too: 1 for equal texts.

    A node that occurs several times counts once.
    """
    nodes, others = F.array_distinct(F.split(one, "[;/.]")), F.array_distinct(F.split(other, "[;/.]"))
    return F.when(one == other, 1.0).otherwise(
        F.size(F.array_intersect(nodes, others)) / F.greatest(F.size(nodes), F.size(others))
    )


def edited_paragraphs(before: Column, after: Column) -> Column:
    """Where the paragraphs of two fingerprints differ; null if their roots are equal.

    Returns ``first``, ``before_end`` and ``after_end``: paragraphs from
    ``first`` up to those ends were replaced; all others are the same.
    """
    old, new = (F.regexp_extract_all(tree, F.lit("/([0-9a-f]{8})"), F.lit(1)) for tree in (before, after))

    def alike(one: Column, other: Column) -> Column:
        """Number of equal paragraphs before the first difference."""
        same = F.zip_with(one, other, lambda x, y: x.eqNullSafe(y))
        at = F.array_position(same, False)
        return F.when(at == 0, F.size(one)).otherwise(at - 1).cast("int")

    shorter = F.least(F.size(old), F.size(new))
    first = alike(old, new)
    last = F.least(alike(F.reverse(old), F.reverse(new)), shorter - first)
    return F.when(F.left(before, F.lit(64)) != F.left(after, F.lit(64)), F.struct(
        first.alias("first"), (F.size(old) - last).alias("before_end"), (F.size(new) - last).alias("after_end")
    ))


def compare_versions(texts: DataFrame, text_col: str, others: dict[str, str]) -> DataFrame:
    """``texts`` with the fingerprint of ``text_col`` and its likeness to other text columns.

    ``others`` names, for each other column, what to call it: a column named
    ``edited`` adds ``edited_fingerprint`` and ``near_edited``.  The compared
    texts themselves are dropped; all other columns stay, and must not have
    these names.

    Null texts count as empty.  Texts of any length are taken whole.  Repeated
    rows give repeated results, and an empty table gives no rows.
    """
    kept = [F.col(f"`{name}`") for name in texts.columns if name != text_col and name not in others]
    trees = texts.select(
        *kept, fingerprint(F.col(text_col)).alias("fingerprint"),
        *[fingerprint(F.col(column)).alias(f"{name}_fingerprint") for column, name in others.items()],
    )
    return trees.withColumns({
        f"near_{name}": likeness(F.col("fingerprint"), F.col(f"{name}_fingerprint")) for name in others.values()
    })
