"""Find personal data in texts with DataFrame functions alone.

E-mail and IP addresses, card numbers and international phone numbers are reported as
they match.  Names, national phone numbers and bank accounts are less certain, so three
labelers vote on every span: how it is written, a gazetteer of known parts, and the
words before it.  Expectation-maximisation estimates from their agreement how reliable
each labeler is, and a logistic classifier trained on the resulting probabilities
decides which of the uncertain spans are reported.  Only counts of vote patterns reach
Spark's driver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.storage import stored
from ridelake.sources.tables import read_table

GIVEN_NAMES = (
    "Alice", "Anna", "Carlos", "Carmen", "Charles", "Claire", "David", "Elena", "Elizabeth", "Emma", "François", "Hans",
    "Isabel", "James", "Javier", "Jean", "John", "José", "Juan", "Julia", "Karl", "Laura", "Louis", "Lucía", "Luis", "María",
    "Marie", "Mary", "Michael", "Paul", "Peter", "Pierre", "Robert", "Sarah", "Sophie", "Thomas", "William", "Wolfgang",
)
# Countries whose bank accounts have international numbers, by the two letters they start with.
ACCOUNT_COUNTRIES = ("AT", "BE", "CH", "DE", "DK", "ES", "FI", "FR", "GB", "IE", "IT", "LU", "NL", "NO", "PL", "PT", "SE")
TITLES = ("Mr", "Mrs", "Ms", "Dr", "Herr", "Frau", "Mme")
# Capitalised words that come before a name and are no part of it.
BEFORE_NAMES = ("Name", "Contact", "Signed", "Dear", "Regards", "Prof", "Herrn", "Señor", "Señora", "Monsieur", "Madame")
NAME_CUES = r"(?:name|contact|signed|dear|regards|mrs?|ms|dr|prof|herrn?|frau|señora?|monsieur|madame|m\.?me)\W*$"
PHONE_CUES = r"(?:phone|tel|telephone|call|fax|mobile|cell|telefon|téléphone|teléfono|móvil|handy)\W*$"
ACCOUNT_CUES = r"(?:iban|account|konto|compte|cuenta)\W*(?:no|number|nr)?\W*$"
CONTEXT_CHARS = 24

_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
_DIGITS_ONLY = "[^0-9]"
# A listed name or title always starts a span of its own, so that a capitalised word before it does not hide it.
_KNOWN_START = rf"(?:{'|'.join((*GIVEN_NAMES, *TITLES))})\.?\x20"
_NAME_PART = r"\p{Lu}\p{Ll}++"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: ``possible`` is a cheap test that a text may hold it.

    Possessive quantifiers match what greedy ones would and keep long runs from
    exhausting the stack.
    """

    name: str
    pattern: str
    possible: Callable[[Column], Column]
    well_formed: Callable[[Column], Column]
    certain: bool = True
    known: Callable[[Column], Column] = lambda value: F.lit(0)
    cues: str | None = None


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, _DIGITS_ONLY, "")


def _has_digit(text: Column) -> Column:
    return text.rlike("[0-9]")


KINDS = (
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda text: text.contains("@"), lambda value: F.lit(True),
    ),
    Kind(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _has_digit,
        lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
    ),
    Kind(
        "card", r"[0-9](?:[\x20-]?[0-9]){13,}+", _has_digit,
        lambda value: F.length(_digits(value)).between(14, 19) & F.call_function("luhn_check", _digits(value)),
    ),
    Kind(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda text: text.contains("+"),
        lambda value: F.length(_digits(value)).between(10, 15),
    ),
    Kind(
        "person",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?:{_KNOWN_START}|(?!(?:{'|'.join(BEFORE_NAMES)})\x20){_NAME_PART}\x20(?!{_KNOWN_START})){_NAME_PART}(?:\x20{_NAME_PART})?",
        lambda text: F.lit(True), lambda value: value.rlike(r"^\p{Lu}\p{Ll}+ \p{Lu}\p{Ll}{2,}"), False,
        lambda value: F.when(value.rlike(rf"^(?:{'|'.join(GIVEN_NAMES)}) "), 1).otherwise(-1), NAME_CUES,
    ),
    Kind(
        "local_phone", r"(?<![0-9+.-])(?:\([0-9]{2,5}\)\x20?|0[0-9]{1,4}[\x20/-]|[0-9]{3}[.-])[0-9]{3,4}[\x20.-]?[0-9]{3,4}(?![0-9.-])", _has_digit,
        lambda value: F.length(_digits(value)).between(9, 12), False,
        lambda value: F.when(value.rlike(r"^\(?(?:0|[2-9][0-8][0-9])"), 1).otherwise(-1), PHONE_CUES,
    ),
    Kind(
        "account", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}+(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", _has_digit,
        lambda value: F.length(F.regexp_replace(value, " ", "")).between(15, 34), False,
        lambda value: F.when(value.substr(1, 2).isin(*ACCOUNT_COUNTRIES), 1).otherwise(-1), ACCOUNT_CUES,
    ),
)
BASE_KINDS = tuple(kind.name for kind in KINDS if kind.certain)
_SPAN = "struct<start:int,rank:int,end:int,kind:string,votes:string>"


def _spans(text: Column, rank: int, kind: Kind) -> Column:
    """The matches of one kind with positions and votes; matches of certain kinds that fail its test are dropped."""
    # The pieces between matches have the lengths that the positions need.
    between = F.split(text, kind.pattern, -1)
    pieces = F.zip_with(between, F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))

    def vote(value: Column) -> Column:
        return F.when(value, "+").otherwise("-")

    def votes(value: Column, start: Column) -> Column:
        if kind.certain:
            return F.lit("")
        known = kind.known(value)
        before = F.lower(F.substring(text, F.greatest(start - CONTEXT_CHARS, F.lit(0)) + 1, F.least(start, F.lit(CONTEXT_CHARS))))
        return F.concat(vote(kind.well_formed(value)), vote(known > 0), vote(before.rlike(kind.cues)))

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["gap"]
        end = start + F.coalesce(F.length(piece["value"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    nothing = F.array().cast("array<struct<start:int,end:int,value:string>>")
    placed = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), nothing.alias("found")), step, lambda state: state["found"])
    valid = F.filter(placed, lambda s: s["value"].isNotNull() & (kind.well_formed(s["value"]) if kind.certain else F.lit(True)))
    spans = F.transform(
        valid,
        lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind.name).alias("kind"),
            votes(s["value"], s["start"]).alias("votes"),
        ),
    )
    return F.when(kind.possible(text) & text.rlike(kind.pattern), spans.cast(f"array<{_SPAN}>")).otherwise(F.array().cast(f"array<{_SPAN}>"))


def estimate_truth(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability that each row of ``votes`` (+1 or -1 per labeler, seen ``counts`` times) marks a true span.

    Expectation-maximisation over the share of true spans and each labeler's chance to
    say yes to a true and to a false one, from a start at which all are right most of the time.
    """
    yes = votes > 0
    truth = 0.1 + 0.8 * yes.mean(axis=1)
    for _ in range(rounds):
        weight = np.stack((truth, 1 - truth)) * counts
        total = weight.sum(axis=1) + 2
        says_yes = (weight @ yes + np.array([[1.6], [0.4]])) / total[:, None]
        chance = np.prod(np.where(yes[None], says_yes[:, None], 1 - says_yes[:, None]), axis=2) * total[:, None]
        truth, before = chance[0] / chance.sum(axis=0), truth
        if np.abs(truth - before).max() < 1e-9:
            break
    return truth


def accepted_patterns(patterns: list[tuple[str, str, int]]) -> list[str]:
    """Train the span classifier on ``(kind, votes, count)`` and return the ``kind:votes`` that it accepts."""
    if not patterns:
        return []
    votes = np.array([[1 if v == "+" else -1 for v in row[1]] for row in patterns])
    counts = np.array([row[2] for row in patterns], dtype=float)
    truth = estimate_truth(votes, counts)
    kinds = sorted({row[0] for row in patterns})
    x = np.column_stack((votes, [[row[0] == kind for kind in kinds] for row in patterns])).astype(float)
    w, share = np.zeros(x.shape[1]), counts / counts.sum()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve(x.T @ (x * (share * p * (1 - p))[:, None]) + 1e-3 * np.eye(len(w)), x.T @ (share * (truth - p)) - 1e-3 * w)
    return [f"{row[0]}:{row[1]}" for row, score in zip(patterns, x @ w) if score > 0 and row[1].count("+") >= 2]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Replace ``text`` of ``docs`` by ``personal``: spans ``(start, rank, end, kind, votes)`` by start, then kind.

    Positions count characters from 0, the end is exclusive.  Spans of ``BASE_KINDS`` are
    always reported; others only if they overlap none of these and the trained classifier
    accepts their votes.  A null
    or empty text has no spans; other columns are returned unchanged, one row per row.
    """
    text = F.coalesce("text", F.lit(""))
    others = [c for c in docs.columns if c not in ("text", "personal")]
    spans = [_spans(text, rank, kind) for rank, kind in enumerate(KINDS)]
    found = docs.select(
        *others, F.concat(*spans[: len(BASE_KINDS)]).alias("personal"), F.concat(*spans[len(BASE_KINDS) :]).alias("uncertain")
    )
    apart = lambda u: ~F.exists("personal", lambda s: (s["start"] < u["end"]) & (u["start"] < s["end"]))
    found = stored(found.select(*others, F.concat("personal", F.filter("uncertain", apart)).alias("personal")), "personal-data")
    uncertain = found.select(F.explode("personal").alias("s")).where("s.votes != ''").groupBy("s.kind", "s.votes").count()
    accepted = accepted_patterns(sorted(map(tuple, uncertain.collect())))
    stays = lambda s: (s["votes"] == "") | F.concat(s["kind"], F.lit(":"), s["votes"]).isin(accepted)
    return found.select(*others, F.array_sort(F.filter("personal", stays)).alias("personal"))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_digest(docs: DataFrame) -> DataFrame:
    """Per document the number of spans of each base kind, a checksum of those spans, and all spans as text."""
    spans = F.col("personal")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_personal_data(docs.select("doc_id", "text")).select(
        "doc_id", *map(count, BASE_KINDS),
        F.sha2(span_list(F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"),
        span_list(spans).alias("spans"),
    )


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind in angle brackets.

    Overlapping spans are masked once, under the kind of the first.  A null text stays null.
    """
    original = "_".join(["original", *docs.columns])  # a name that no column has
    marked = find_personal_data(docs.drop("personal").withColumn(original, F.col("text")))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(F.col(original), state["at"] + 1, span["start"] - state["at"])
        parts = F.concat(state["parts"], F.array(gap, F.concat(F.lit("<"), span["kind"], F.lit(">"))))
        return F.when(span["start"] >= state["at"], F.struct(span["end"].alias("at"), parts.alias("parts"))).otherwise(
            F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["parts"].alias("parts"))
        )

    tail = lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(F.col(original), state["at"] + 1, F.length(F.col(original))))
    masked = F.when(F.size("personal") > 0, F.aggregate("personal", empty, step, tail)).otherwise(F.col(original))
    masked = marked.withColumn("text", masked)
    if "personal" in docs.columns:
        raise ValueError("docs already has a column named personal")
    return masked.select(docs.columns)


def corpus_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document of the ``documents`` table."""
    return personal_data_digest(read_table(spark, tables_dir, "documents"))
