"""Mixing documents so that the domains' shares of all tokens meet given weights.

Which domain a document belongs to is a matter of degree. A classifier learns the words that mark
each domain from labelled rows and gives every document a probability for each. Then every document
gets a rate, how often it is used on average, such that the expected tokens of the domains match
their targets: a least-squares fit over non-negative rates by projected gradient steps. A step needs
one sum for each domain over all documents, and changes the rates by an expression on each row.

Everything is built-in Spark expressions. Domains are few: their names and sums are on the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.llm.text import words
from farelens.session import run_folder
from farelens.sources.tables import write_table

TRAINING_TEXTS = 500  # labelled texts of each domain that the markers are learned from, at most
MARKERS = 60  # words that mark a domain
EVIDENCE = 5  # the markers of a text count as this many at most, so probabilities stay soft
STEPS = 20
TOLERANCE = 1e-3  # of a domain's target
FLATTENING = 0.7  # power of the domains' shares that gives the default weights
LOWEST_RATE = 0.5  # in a fit whose rates are scaled up afterwards, which at most doubles them
DRAWS = 1 << 20


def learn_markers(labelled: DataFrame, domain: str) -> dict[str, list[str]]:
    """The words that tell the domains apart best, for every domain of the labelled rows.

    A word marks the domain where the largest share of texts has it; the words with the greatest
    lead over the other domains are taken. ``labelled`` has ``text`` and the column ``domain``. A
    text counts once in a domain, however many copies it has there.
    """
    rows = (labelled.select("text", F.col(domain).alias("domain")).where("domain is not null")
            .withColumn("draw", F.xxhash64("text")))
    domains = [row.domain for row in rows.select("domain").distinct().orderBy("domain").collect()]
    if not domains:
        return {}
    # drawn by their hashes alone, so that only the drawn texts are exchanged
    drawn = reduce(DataFrame.union, [
        rows.where(F.col("domain") == d).select("domain", "draw").distinct()
        .orderBy("draw").limit(TRAINING_TEXTS) for d in domains])
    sample = rows.join(F.broadcast(drawn), ["domain", "draw"]).select("domain", "text").distinct()
    folder = run_folder(labelled.sparkSession, "domain_markers")
    texts = write_table(sample.select(
        "domain", F.array_distinct(words(F.lower("text"))).alias("words")), f"{folder}/texts")
    totals = {row.domain: row["count"] for row in texts.groupBy("domain").count().collect()}
    shares = {d: F.sum((F.col("domain") == d).cast("int")) / totals[d] for d in domains}
    counted = (texts.select("domain", F.explode("words").alias("word"))
               .groupBy("word").agg(F.array(*[shares[d] for d in domains]).alias("shares")))
    ordered = F.sort_array("shares", asc=False)
    lead = F.get(ordered, 0) - F.coalesce(F.get(ordered, 1), F.lit(0.0))
    place = F.array_position("shares", F.array_max("shares")) - 1
    leading = write_table(counted.select("word", place.alias("at"), lead.alias("lead")),
                          f"{folder}/words")
    return {d: [row.word for row in leading.where(F.col("at") == i)
                .orderBy(F.desc("lead"), "word").limit(MARKERS).collect()]
            for i, d in enumerate(domains)}


def with_domains(docs: DataFrame, markers: dict[str, list[str]]) -> DataFrame:
    """``row, tokens, domains`` of every document: its columns, its words, and probabilities.

    A marker is taken to occur in a text of its own domain e times as often as in another. The
    probabilities of a text without markers are equal.
    """
    found = F.array(*[F.size(F.array_intersect("words", F.array(*map(F.lit, marks)))) if marks
                      else F.lit(0) for marks in markers.values()])
    # each step is a column, since lambdas evaluate expressions again for every element
    return (docs.select(F.struct("*").alias("row"), words(F.lower("text")).alias("words"))
            .select("row", F.size("words").cast("bigint").alias("tokens"), found.alias("found"))
            .withColumn("all_found", F.aggregate("found", F.lit(0), lambda a, x: a + x))
            .withColumn("weights", F.transform("found", lambda x: F.exp(
                x * F.least(F.lit(1.0), EVIDENCE / F.greatest("all_found", F.lit(1))))))
            .withColumn("weight", F.aggregate("weights", F.lit(0.0), lambda a, x: a + x))
            .select("row", "tokens", F.transform("weights", lambda w: w / F.col("weight"))
                    .alias("domains")))


def _totals(members: DataFrame, rate: Column, domains: int) -> list[float]:
    """Expected tokens of each domain when every document is used ``rate`` times."""
    sums = members.agg(*[F.sum(rate * F.col("tokens") * F.col("domains")[d]) for d in range(domains)])
    return [total or 0.0 for total in sums.first()] if domains else []


def targets_for(totals: list[float], weights: list[float]) -> list[float]:
    """Token targets in proportion to ``weights``, just large enough that no domain has to shrink."""
    size = max((total / weight for total, weight in zip(totals, weights) if weight), default=0.0)
    return [weight * size for weight in weights]


def fit_rates(members: DataFrame, weights: list[float] | None = None) -> Column:
    """The rate of every row of ``members``, which has ``tokens`` and ``domains``.

    Starting from 1, each step changes a row's rate by the relative errors of its domains' totals
    and keeps it from falling below 0. Without ``weights``, the domains' shares are evened out a
    little, by a power of 0.7, and no document is given up for that: where the fit leaves rates
    below 1, all are scaled up until the smallest is 1, which keeps the shares.
    """
    rate = F.lit(1.0)
    domains = members.select(F.size("domains").alias("n")).first()
    if domains is None:
        return rate
    base = _totals(members, rate, domains.n)
    targets = targets_for(base, weights or [total ** FLATTENING for total in base])
    used = base
    lowest = F.lit(0.0 if weights else LOWEST_RATE)
    for _ in range(STEPS):
        errors = [(target - now) / total if total else 0.0
                  for target, now, total in zip(targets, used, base)]
        if all(abs(target - now) <= TOLERANCE * target for target, now in zip(targets, used)):
            break
        change = reduce(lambda a, b: a + b,
                        [F.col("domains")[d] * error for d, error in enumerate(errors)])
        rate = F.greatest(lowest, rate + change)
        used = _totals(members, rate, domains.n)
    if weights:
        return rate
    return rate / min(1.0, members.agg(F.min(rate)).first()[0])


def _copies() -> Column:
    """A whole number of uses whose mean over documents is the rate, drawn by id and text."""
    draw = F.pmod(F.xxhash64("row.doc_id", "row.text"), F.lit(DRAWS)) / DRAWS
    return F.floor(F.col("rate") + draw).cast("int")


def document_rates(docs: DataFrame, domain: str = "lang",
                   weights: dict[str, float] | None = None) -> DataFrame:
    """``row, tokens, domains, rate, copies`` of every document.

    ``docs`` has ``doc_id, text`` and the column ``domain``, which may be null; the rows where it is
    known are the labelled ones. ``weights`` gives the wanted share of each domain; one that it
    does not name gets none. Without ``weights``, every document has at least one copy. Null texts
    have no tokens. The domains of ``domains`` are in the order of their names; without any labelled
    row, every rate is 1.
    """
    markers = learn_markers(docs, domain)
    members = with_domains(docs, markers)
    narrow = write_table(members.select("tokens", "domains"),
                         f"{run_folder(docs.sparkSession, 'domain_mix')}/members")
    wanted = [weights.get(name, 0.0) for name in markers] if weights else None
    return (members.withColumn("rate", fit_rates(narrow, wanted) if markers else F.lit(1.0))
            .withColumn("copies", _copies()))


def mix_documents(docs: DataFrame, domain: str = "lang",
                  weights: dict[str, float] | None = None) -> DataFrame:
    """The documents, each as often as its rate says, with all their columns."""
    return (document_rates(docs, domain, weights)
            .select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy"))
            .select("row.*"))
