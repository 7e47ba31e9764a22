"""Sampling a training mix whose sources, languages and topics have given shares of the tokens.

Iterative proportional fitting (raking) scales the tokens of each cell, a combination of the
categories, until all marginals agree with their targets.  A document is then taken as often
as its cell's weight says: the whole part for certain, the rest with that probability, decided
by a hash of its id.
"""

from __future__ import annotations

import warnings

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OTHER = "other"


def rake(tokens: np.ndarray, targets: list[np.ndarray], rounds: int = 1000, within: float = 1e-9) -> np.ndarray:
    """Scales a table of token counts, one axis a dimension, until its marginals have the target shares.

    A category without tokens can't get any; its target is spread over the others.
    """
    held = tokens / max(tokens.sum(), 1)
    others = [tuple(k for k in range(held.ndim) if k != axis) for axis in range(held.ndim)]
    wanted = [np.where(held.sum(axis=o) > 0, t, 0) for o, t in zip(others, targets)]
    wanted = [t / max(t.sum(), 1e-300) for t in wanted]
    for _ in range(rounds):
        before = held
        for other, want in zip(others, wanted):
            now = held.sum(axis=other)
            held = held * np.expand_dims(np.divide(want, now, out=np.zeros_like(want), where=now > 0), other)
        if np.abs(held - before).max() < within:
            break
    else:
        warnings.warn(f"Raking hasn't converged after {rounds} rounds; the targets may contradict each other.")
    return held


def _known(column: str, target: dict[str, float]) -> Column:
    named = [k for k in target if k != OTHER]
    return F.when(F.col(column).isin(*named), F.col(column)).otherwise(F.lit(OTHER)) if named else F.lit(OTHER)


def mix(docs: DataFrame, targets: dict[str, dict[str, float]], tokens: Column, fraction: float = 0.5, seed: int = 1) -> DataFrame:
    """Adds ``mix_weight`` and ``mix_copies`` to documents, so that copies times tokens meet the targets.

    ``targets`` gives, for each column, the share of each value.  Values without a share of
    their own, nulls included, count as "other", whose share is what the named ones leave.
    ``fraction`` is the size of the mix in relation to all tokens.  Rows that aren't drawn
    have 0 copies.  An empty table stays empty.
    """
    targets = {c: t | {OTHER: max(0.0, 1 - sum(v for k, v in t.items() if k != OTHER))} for c, t in targets.items()}
    names = [list(t) for t in targets.values()]
    cell = [_known(c, t).alias(f"_mix_{k}") for k, (c, t) in enumerate(targets.items())]
    at = [f"_mix_{k}" for k in range(len(cell))]
    # At most one row for each combination of the values that the targets name.
    counts = np.zeros([len(n) for n in names])
    for *values, n in docs.select(*cell, tokens.alias("_n")).groupBy(*at).agg(F.sum("_n")).collect():
        counts[tuple(n.index(v) for n, v in zip(names, values))] = n or 0
    raked = rake(counts, [np.array(list(t.values())) for t in targets.values()])
    weight = np.divide(raked * counts.sum() * fraction, counts, out=np.zeros_like(counts), where=counts > 0)
    pairs = [x for place in np.ndindex(*counts.shape) for x in (F.lit("\x1f".join(n[i] for n, i in zip(names, place))), F.lit(float(weight[place])))]
    key = F.concat_ws("\x1f", *cell)
    chance = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    out = docs.withColumn("mix_weight", F.element_at(F.create_map(*pairs), key))
    return out.withColumn("mix_copies", (F.floor("mix_weight") + (chance < F.col("mix_weight") - F.floor("mix_weight")).cast("long")).cast("int"))


def token_estimate(text: Column) -> Column:
    """About how many tokens a text has, at four bytes a token; null texts have none."""
    return F.coalesce(F.octet_length(text) / 4, F.lit(0.0))


def capped_shares(docs: DataFrame, column: str, tokens: Column, most: float) -> dict[str, float]:
    """A target of ``most`` for each value of a column that holds more of the tokens than that.

    At most 1 / most values can, whatever the number of values.
    """
    held = docs.groupBy(column).agg(F.sum(tokens).alias("n"))
    total = held.agg(F.sum("n")).first()[0] or 0
    return {value: most for value, _ in held.where(F.col(column).isNotNull() & (F.col("n") > most * total)).collect()}


# Topics by what their texts contain.
TOPICS = {"legal": ["icense", "icence", "opyright"], "contact": ["@"], "tabular": [" | "]}


def topic(text: Column, topics: dict[str, list[str]] | None = None) -> Column:
    """The first topic of which the text contains a mark, or "other"."""
    found = F.lit(OTHER)
    for name, marks in reversed((topics or TOPICS).items()):
        has = F.lit(False)
        for mark in marks:
            has = has | text.contains(mark)
        found = F.when(has, F.lit(name)).otherwise(found)
    return found
