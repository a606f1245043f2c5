"""Mix sources, languages and topics to target weights by iterative proportional fitting."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OTHER = "other"


@dataclass
class Margin:
    """Target token shares of one property of a document.

    ``value`` gives the property; ``shares`` names the values that matter and
    the share of tokens each should have.  All further values, and null, count
    together as ``other`` and get the share that is left.
    """

    value: Column
    shares: dict[str, float]

    def category(self) -> Column:
        return F.when(self.value.isin(list(self.shares)), self.value).otherwise(OTHER)


def evened(docs: DataFrame, tokens: Column, group: Margin, value: Column, most: float = 1.2) -> Margin:
    """A margin that evens out the values of a property within each category of ``group``.

    Small values are raised towards an equal share, by at most the factor
    ``most`` against the largest.  The shares of each category add up to the one
    that ``group`` gives it, so both margins can hold at once, even where
    property and category coincide.  ``value`` must have few values, such as
    learned topics.
    """
    counted = docs.select(group.category().alias("category"), value.cast("string").alias("value"), tokens.alias("tokens"))
    found = counted.groupBy("category", "value").agg(F.sum("tokens").alias("tokens")).filter("tokens > 0").collect()
    wanted: dict[str, dict[str, float]] = {}
    for category, name, count in found:
        wanted.setdefault(category, {})[f"{category} {name}"] = count
    shares = {}
    for category, own in wanted.items():
        largest = max(own.values())
        raised = {name: count * min(most, (largest / count) ** 0.5) for name, count in own.items()}
        share = group.shares.get(category, max(0.0, 1 - sum(group.shares.values())))
        shares |= {name: share * count / sum(raised.values()) for name, count in raised.items()}
    return Margin(F.concat_ws(" ", group.category(), value.cast("string")), shares)


def rake(tokens: np.ndarray, targets: list[np.ndarray], tolerance: float = 1e-9, rounds: int = 10_000) -> list[np.ndarray]:
    """Factors for each axis that bring a table of token counts to the target shares.

    Each round scales every axis in turn to its targets, until all hold.
    A category without tokens cannot be scaled: its factor stays 1 and its
    share goes to the others.
    """
    factors = [np.ones(len(target)) for target in targets]
    weights = tokens / max(tokens.sum(), 1)
    for _ in range(rounds):
        worst = 0.0
        for axis, target in enumerate(targets):
            now = weights.sum(axis=tuple(a for a in range(weights.ndim) if a != axis))
            wanted = np.where(now > 0, target, 0)
            wanted = wanted / (wanted.sum() or 1)
            step = np.divide(wanted, now, out=np.ones_like(now), where=now > 0)
            worst = max(worst, np.abs(wanted - now).max())
            factors[axis] *= step
            weights = weights * step.reshape([-1 if a == axis else 1 for a in range(weights.ndim)])
        if worst < tolerance:
            break
    return factors


def sampling_rate(docs: DataFrame, tokens: Column, margins: dict[str, Margin]) -> Column:
    """Probability with which to keep a document, so that the kept tokens meet all ``margins``.

    Tokens are counted over all documents by category.  The table has a row
    for each combination of the categories that the margins name, however many
    documents or sources there are, so it is fitted on the driver.  The rates
    are as high as they can be without needing a document twice.
    """
    names = list(margins)
    counted = docs.select(*[m.category().alias(name) for name, m in margins.items()], tokens.alias("_tokens"))
    found = counted.groupBy(*names).agg(F.sum("_tokens").alias("_tokens")).collect()
    labels = [[*margins[name].shares, OTHER] for name in names]
    table = np.zeros([len(own) for own in labels])
    for row in found:
        table[tuple(own.index(row[name]) for name, own in zip(names, labels))] += row["_tokens"] or 0
    targets = [np.array([*m.shares.values(), max(0.0, 1 - sum(m.shares.values()))]) for m in margins.values()]
    factors = rake(table, targets)
    rates = reduce(np.multiply.outer, factors)
    scale = 1 / (rates[table > 0].max(initial=0) or 1)

    def factor(name: str, own: list[str], values: np.ndarray) -> Column:
        pairs = [F.lit(x) for label, value in zip(own, values) for x in (label, float(value))]
        return F.create_map(*pairs)[margins[name].category()]

    return reduce(lambda a, b: a * b, map(factor, names, labels, factors), F.lit(float(scale)))


def drawn(key: Column | str, rate: Column, seed: int = 0) -> Column:
    """True for a share ``rate`` of the keys, always the same ones for a seed."""
    uniform = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 40)) / float(1 << 40)
    return uniform < rate


def mix(
    docs: DataFrame, tokens: Column, margins: dict[str, Margin], id_col: str = "doc_id", seed: int = 0
) -> DataFrame:
    """One row per document: its id, ``n_tokens``, its category in each margin, ``rate`` and ``selected``.

    Documents are selected by a hash of their id with probability ``rate``,
    so a repeated run selects the same ones, and repeated rows are all selected
    or all left out.  Null texts have no tokens but follow the same rates; null
    ids share one draw.  No documents give no rows.
    """
    rate = sampling_rate(docs, tokens, margins)
    categories = [m.category().alias(name) for name, m in margins.items()]
    return docs.select(
        id_col, tokens.alias("n_tokens"), *categories, rate.alias("rate"), drawn(id_col, rate, seed).alias("selected")
    )
