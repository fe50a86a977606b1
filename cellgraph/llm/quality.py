"""Quality rules for documents, with the hosts they come from as further evidence.

Each document is measured and held against a few plain rules.  What speaks
against it is added up: the symbols in its own text, and how often documents of
its host break a rule, each as a share of what is enough alone.  So a text full
of symbols goes from any host, one with some symbols goes from a poor host, and
a host whose documents mostly break a rule is rejected as a whole, since its
remaining pages are rarely better.  Small hosts give unreliable rates, so a
host's rate is shrunk towards what is usual: the failures of all hosts give a
beta prior, and the host is judged by its posterior mean.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellgraph.session import Workspace

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long"
REPORTED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes], window: int = 8) -> int:
    """How many words lie in a window of ``window`` words that the text holds twice or more.

    Windows are numbered by doubling: runs of one word, then two, then four, so
    equal numbers mean equal windows and memory grows with the text alone.
    """
    starts = len(words) - window + 1
    if starts < 2:
        return 0
    numbers: dict[bytes, int] = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    if len(numbers) == len(words):
        return 0
    span = 1
    while span < window:
        step = min(span, window - span)
        pairs = codes[: len(codes) - step] * (codes.max() + 1) + codes[step:]
        codes, span = np.unique(pairs, return_inverse=True)[1], span + step
    repeated = np.flatnonzero(np.bincount(codes)[codes] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, repeated, 1)
    np.add.at(edges, repeated + window, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def measure(text: str | None) -> tuple[int, int, int, int, int, int]:
    """``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines`` of a text; null counts as empty.

    Words are split at ASCII white space.  Lines count if they hold a word; a
    duplicate line equals an earlier one.
    """
    text = text or ""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
    )


def measures(text: Column) -> Column:
    """The measures of a text column as one struct."""

    @F.pandas_udf(MEASURES)
    def measured(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in texts], columns=[m.split()[0] for m in MEASURES.split(", ")], dtype="int64")

    return measured(text)


def base_failed() -> Column:
    """Too short, or over 30% of the words lie in repeated passages."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def own_evidence() -> Column:
    """What a document's own text says against it; over 1 is enough to reject it.

    Symbols reach 1 at a tenth of the characters.  A document that fails the base rules has 2.
    """
    return F.when(base_failed(), F.lit(2.0)).otherwise(10 * F.col("n_symbols") / F.greatest("word_chars", F.lit(1)))


def rules() -> dict[str, Column]:
    """The rules a host is judged by; each column is true where a document breaks the rule.

    Good documents repeat lines too, so lines tell something about hosts only.
    """
    return {
        "base": base_failed(),
        "symbols": 10 * F.col("n_symbols") > F.col("word_chars"),
        "lines": 10 * F.col("n_dup_lines") > 3 * F.col("n_lines"),
    }


def _prior(rate: float | None, spread: float | None) -> tuple[float, float]:
    """The beta distribution with this mean and variance; without a usable variance, one with the weight of a host of 1."""
    rate = min(max(rate or 0.0, 1e-6), 1 - 1e-6)
    weight = rate * (1 - rate) / spread - 1 if spread else 1.0
    weight = min(max(weight, 1.0), 1e6)
    return rate * weight, (1 - rate) * weight


def host_evidence(measured: DataFrame, host_col: str, work: Workspace, max_rate: float = 0.5) -> DataFrame:
    """``host_col, evidence`` of every host that tips the scale for one of its documents.

    The evidence is the host's highest shrunk failure rate of a rule, as a share
    of ``max_rate``.  Hosts that change no verdict are left out, which keeps the
    table small.  Failures are counted on the map side first, so a host with most
    of the rows sends one row per task.  Documents without a host are no host.
    """
    broken, own = rules(), own_evidence()
    hosts = work.keep(
        measured.where(F.col(host_col).isNotNull())
        .groupBy(host_col)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.max(F.when(own <= 1, own)).alias("closest"),
            *(F.count_if(c).alias(r) for r, c in broken.items()),
        ),
        "hosts",
    )
    # Spread between hosts, less what chance alone adds to their rates.
    rates = hosts.agg(*(F.avg(F.col(r) / F.col("n")).alias(r) for r in broken)).first()
    chance = {r: rates[r] * (1 - rates[r]) if rates[r] is not None else 0.0 for r in broken}
    spreads = hosts.agg(
        *(F.greatest(F.var_pop(F.col(r) / F.col("n")) - F.avg(F.lit(chance[r]) / F.col("n")), F.lit(0.0)).alias(r) for r in broken)
    ).first()
    shrunk = []
    for rule in broken:
        a, b = _prior(rates[rule], spreads[rule])
        shrunk.append((F.col(rule) + a) / (F.col("n") + a + b))
    judged = hosts.select(host_col, "closest", (F.greatest(*shrunk) / max_rate).alias("evidence"))
    return work.keep(judged.where(F.col("closest") + F.col("evidence") > 1).select(host_col, "evidence"), "evidence")


def _passes() -> Column:
    """Whether a document's own evidence and that of its host, if any, stay within 1."""
    return F.col("own") + F.coalesce("evidence", F.lit(0.0)) <= 1


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """``id, <measures>, base_failed, kept`` for every row of ``docs``.

    A document is kept if it passes the base rules and its symbols and its host
    together do not speak against it.  Null and empty texts have no words and
    fail; a document without a host is judged alone.  Repeated rows are measured
    and counted each; other columns are ignored.  An empty table gives an empty
    result.
    """
    work = Workspace(docs.sparkSession, "quality")
    rows = docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), measures(F.col(text_col)).alias("m"))
    measured = work.keep(rows.select("id", "host", "m.*"), "measured")
    hosts = host_evidence(measured, "host", work)
    return measured.withColumn("own", own_evidence()).join(hosts, "host", "left").select(
        F.col("id").alias(id_col),
        *REPORTED,
        base_failed().alias("base_failed"),
        _passes().alias("kept"),
    )


def keep_good(docs: DataFrame, text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The rows of ``docs`` that ``quality_verdicts`` keeps, with the same columns.

    Texts are measured twice, once for the hosts and once to filter, so that no
    text is shuffled.
    """
    work = Workspace(docs.sparkSession, "quality")
    measured = docs.select(F.col(host_col).alias("host"), measures(F.col(text_col)).alias("m")).select("host", "m.*")
    hosts = host_evidence(measured, "host", work)
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col(host_col).alias("host"), measures(F.col(text_col)).alias("m"))
    judged = rows.select("doc", "host", "m.*").select("doc", "host", own_evidence().alias("own"))
    return judged.join(hosts, "host", "left").where(_passes()).select("doc.*")
