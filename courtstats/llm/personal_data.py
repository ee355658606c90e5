"""Personal data in texts: exact patterns, and further spans that weak labelers and a trained classifier agree on.

E-mail and IP addresses, payment cards and international phone numbers have patterns exact enough to be taken as
they are. Other spans are only candidates: spelled-out addresses, national phone numbers, social security numbers,
bank accounts, names, street addresses and birth dates. Labelers vote on each: its format, a gazetteer, and the
words around it. Nobody marks any text: expectation-maximisation estimates from the agreement of votes how reliable
every labeler is, and so how likely each candidate is personal data. A classifier of the span's shape and
surroundings is trained on these estimates and decides.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtstats.session import limit_text_batches, written

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban", "name", "address", "birth")
SAMPLE_SPANS = 20_000  # candidates of each kind, at most, that the classifier is trained on
FEATURES = 2 ** 16  # hashed
CONTEXT = 60  # characters on either side that labelers and features look at

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# No match can begin within a run of digits, so that long runs are read once.
IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

CANDIDATES = {
    "email": re.compile(r"(?<![\w.+-])[\w.+-]{1,64} ?[(\[{]at[)\]}] ?[\w-]{1,63}(?: ?(?:\.|[(\[{]dot[)\]}]) ?[\w-]{2,63}){1,4}", re.I),
    "phone": re.compile(r"(?<![\w+(-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])"),
    "ssn": re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    "iban": re.compile(r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"),
    "name": re.compile(r"(?<!\w)[A-ZÀ-Þ][a-zß-ÿ]+\.?(?: [A-ZÀ-Þ][a-zß-ÿ]+){1,3}(?!\w)"),
    "address": re.compile(r"(?<!\w)[0-9]{1,5} (?:[A-Z][a-z]+ ){1,3}(?:Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Boulevard|Blvd)\b"
                          r"|(?<!\w)[A-ZÄÖÜ][a-zäöüß]+(?:straße|strasse|weg|platz|gasse) [0-9]{1,4}[a-z]?(?!\w)"
                          r"|(?<!\w)[0-9]{1,4},? (?:rue|avenue|boulevard|calle|avenida) (?:d[eu] |la |del )*[A-ZÀ-Þ][a-zß-ÿ]+(?!\w)"),
    "birth": re.compile(r"(?<![\w./-])(?:[0-9]{1,2}[./-][0-9]{1,2}[./-][12][0-9]{3}|[12][0-9]{3}-[0-9]{2}-[0-9]{2})(?![\w/-])"),
}

#: Frequent given names in English, French, German and Spanish.
GIVEN_NAMES = frozenset("""
    Adam Alexander Alice Amy Ana Andrea Andrew Anna Anne Antonio Barbara Benjamin Brian Carlos Carmen Carol Catherine
    Charles Charlotte Christian Christine Claire Claudia Daniel David Diana Edward Elena Elizabeth Emily Emma Eric
    Felix Fernando Francisco Frank François Franz George Hannah Hans Heather Helen Henry Ingrid Isabel Jack Jacques
    James Jane Javier Jean Jennifer Jessica Joan Johann Johannes John Jonas José Joseph Juan Julia Julie Karen Karl
    Katharina Katherine Kevin Klaus Laura Leon Linda Lisa Louis Lucas Lucía Luis Manuel Marco Margaret María Maria Marie
    Mark Martha Martin Mary Matthew Michael Michel Miguel Monika Nancy Nathalie Nicole Nina Oliver Pablo Patricia Paul
    Pedro Peter Philippe Pierre Rachel Richard Robert Rosa Ruth Samuel Sandra Sarah Sebastian Sofia Sophie Stefan
    Stephen Susan Thomas Ursula Victoria Walter William Wolfgang
""".split())
TITLES = frozenset("mr mrs ms miss dr prof professor herr frau monsieur madame mme señor señora sr sra don doña".split())
#: Words that announce a kind of personal data when they stand shortly before it.
CUES = {
    "email": "email mail e-mail contact write reach address correo courriel",
    "phone": "call phone tel telephone telefon teléfono téléphone mobile cell fax contact reach ring number",
    "card": "card credit visa mastercard amex debit karte tarjeta carte paid payment",
    "ssn": "ssn social security insurance taxpayer number",
    "iban": "iban account bank konto cuenta compte transfer pay",
    "name": "name named called contact regards sincerely from by signed dear patient customer employee tenant",
    "address": "address lives live living resides at home ship deliver adresse dirección wohnhaft",
    "birth": "born birth dob birthday geboren née né nacido nacida birthdate",
}
CUES = {kind: frozenset(words.split()) for kind, words in CUES.items()}
#: Words after which a number or title is rarely personal.
OTHER_TOPICS = frozenset("""
    version release build isbn issn issue page chapter section figure table model part serial order invoice published
    copyright founded established university college street church battle saint mount lake river fictional
""".split())
WORD = re.compile(r"[^\W\d_][\w'-]*")


def ends_with_domain(text: str, at: int, start: int) -> tuple[int, int] | None:
    """The e-mail address around the ``@`` at ``at`` that begins no earlier than ``start``."""
    first = at
    while first > start and text[first - 1] in LOCAL_PART:
        first -= 1
    domain = DOMAIN.match(text, at + 1)
    return (first, domain.end()) if domain and first < at else None


def luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def exact_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all matches of the exact patterns, by kind as in ``BASE_KINDS``, then start."""
    spans, start, at = [], 0, text.find("@")
    while at >= 0:
        if found := ends_with_domain(text, at, start):
            spans.append(("email", *found))
            start = found[1]
        at = text.find("@", max(start, at + 1))
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(is_byte(part) for part in m.groups())]
    spans += [("card", *m.span()) for m in CARD.finditer(text)
              if m.end() - m.start() >= 16 and 16 <= len(d := digits_of(m[0])) <= 19 and luhn(d)]
    spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits_of(m[0])) <= 15]
    return spans


def is_byte(digits: str) -> bool:
    return len(significant := digits.lstrip("0")) <= 3 and int(significant or 0) <= 255


def candidate_spans(text: str, taken: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Further spans that may be personal data and don't overlap ``taken`` or each other, by start."""
    found = []
    for kind, pattern in CANDIDATES.items():
        if kind == "email" and not re.search(r"[(\[{]at[)\]}]", text, re.I):
            continue
        for m in pattern.finditer(text):
            span = person(text, *m.span()) if kind == "name" else m.span()
            if span:
                found.append((kind, *span))
    found += [("card", *m.span()) for m in CARD.finditer(text)
              if 13 <= m.end() - m.start() <= 30 and 13 <= len(d := digits_of(m[0])) <= 15 and luhn(d)]
    free, end = [], 0
    others = sorted((start, end) for _, start, end in taken)
    at = 0
    for kind, start, stop in sorted(found, key=lambda s: (s[1], -s[2], KINDS.index(s[0]))):
        while at < len(others) and others[at][1] <= start:
            at += 1
        if start >= end and (at == len(others) or others[at][0] >= stop):
            free.append((kind, start, stop))
            end = stop
    return free


def person(text: str, start: int, end: int) -> tuple[int, int] | None:
    """The part of a run of capitalised words that follows a title or begins with a given name, if two words long."""
    words = [(start + m.start(), m[0]) for m in re.finditer(r"[^ ]+", text[start:end])]
    for i, (at, word) in enumerate(words):
        titled = i > 0 and words[i - 1][1].rstrip(".").lower() in TITLES
        if titled or (word in GIVEN_NAMES and i + 1 < len(words)):
            return at, end
    return None


@dataclass
class Surroundings:
    """A candidate with the lower-case words before it, nearest first, and those after it."""

    kind: str
    text: str
    before: list[str]
    after: list[str]

    @classmethod
    def of(cls, text: str, kind: str, start: int, end: int) -> Surroundings:
        before = WORD.findall(text[max(0, start - CONTEXT):start].lower())[:-6:-1]
        return cls(kind, text[start:end], before, WORD.findall(text[end:end + CONTEXT].lower())[:3])


def format_vote(c: Surroundings) -> int:
    """Whether numbers are in their valid range, and checksums right."""
    digits = digits_of(c.text)
    if c.kind == "ssn":
        return 1 if digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00" else -1
    if c.kind == "iban":
        compact = c.text.replace(" ", "")
        return 1 if int("".join(str(int(x, 36)) for x in compact[4:] + compact[:4])) % 97 == 1 else -1
    if c.kind == "phone":
        return 1 if digits[0] not in "01" and digits[3] not in "01" else -1
    if c.kind == "card":
        return 1 if digits[:2] in ("34", "37", "36", "38", "30") else -1
    if c.kind == "birth":
        year = int(next(part for part in re.split("[./-]", c.text) if len(part) == 4))
        return 1 if 1900 <= year <= 2025 else -1
    return 0


def gazetteer_vote(c: Surroundings) -> int:
    """Whether a known given name is part of the span or stands close before it."""
    words = {w.capitalize() for w in [*WORD.findall(c.text.replace(".", " ")), *c.before[:3]]}
    return 1 if words & GIVEN_NAMES else -1 if c.kind == "name" else 0


def cue_vote(c: Surroundings) -> int:
    """Whether a word that announces this kind of data, or a title, stands shortly before it."""
    return 1 if CUES[c.kind] & set(c.before) or c.kind == "name" and TITLES & set(c.before[:1]) else 0


def topic_vote(c: Surroundings) -> int:
    """Whether the words around belong to another topic."""
    return -1 if OTHER_TOPICS & {*c.before[:3], *c.after[:2]} else 0


def first_person_vote(c: Surroundings) -> int:
    """Whether somebody speaks of a person: "my", "his", "her" and the like."""
    return 1 if {"my", "his", "her", "your", "their", "me", "him", "mein", "mi", "mon", "ma"} & set(c.before) else 0


LABELERS = (format_vote, gazetteer_vote, cue_vote, topic_vote, first_person_vote)


def features(c: Surroundings) -> list[int]:
    """Hashed features of a candidate; always the same number of them."""
    shape = re.sub(r"[a-zß-ÿ]+", "a", re.sub(r"[A-ZÀ-Þ]", "A", re.sub(r"[0-9]", "9", c.text)))[:24]
    first = WORD.search(c.text)
    named = ["", f"shape {shape}", f"first {first[0].lower() if first else ''}", f"after {c.after[0] if c.after else ''}",
             *[f"before {w}" for w in (c.before + [""] * 4)[:4]]]
    return [zlib.crc32(f"{c.kind} {name}".encode()) % FEATURES for name in named]


SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("votes", pa.string()),
                  ("features", pa.list_(pa.int32()))])


def read_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` of every document; spans of the exact patterns have null in ``votes`` and ``features``."""

    limit_text_batches(docs)
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for text in batch.column(1):
                text = text.as_py()
                exact = exact_spans(text)
                found = [{"kind": kind, "start": start, "end": end} for kind, start, end in exact]
                for kind, start, end in candidate_spans(text, exact):
                    c = Surroundings.of(text, kind, start, end)
                    found.append({"kind": kind, "start": start, "end": end, "features": features(c),
                                  "votes": "".join("-0+"[labeler(c) + 1] for labeler in LABELERS)})
                spans.append(found)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(SPAN))], names=["doc_id", "spans"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        read, f"doc_id {doc_id}, spans array<struct<kind:string,start:int,end:int,votes:string,features:array<int>>>")


def label_model(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """How likely each pattern of votes (-1, 0, 1) marks personal data, and how each labeler votes.

    Expectation-maximisation over the patterns of one kind and how often each occurs. A labeler's reliability is how
    often it votes each way on personal data (``rates[1]``) and on other spans (``rates[0]``); one that votes alike on
    both counts for nothing. Labelers start as mostly right, with the weight of 10 votes on either side.
    """
    start = np.array([[0.6, 0.3, 0.1], [0.1, 0.3, 0.6]])[:, None]
    rates, share = np.repeat(start, votes.shape[1], axis=1), 0.5
    cast = np.stack([votes == v for v in (-1, 0, 1)], 2)
    for _ in range(rounds):
        evidence = (cast * np.log(rates[1] / rates[0])).sum((1, 2))
        likely = 1 / (1 + np.exp(-(np.log(share / (1 - share)) + evidence)))
        seen = np.stack([np.einsum("p,pjv->jv", counts * weight, cast) for weight in (1 - likely, likely)])
        rates = (seen + 10 * start) / (seen.sum(2, keepdims=True) + 10)
        share = float((counts @ likely + 1) / (counts.sum() + 2))
    return likely, rates


def train(spans: DataFrame) -> np.ndarray:
    """Weights of the hashed features, from all candidates' votes and a bounded sample of their features.

    ``spans`` holds ``kind, votes, features``, a row for each candidate. The driver gets one count for each pattern of
    votes, and at most ``SAMPLE_SPANS`` candidates of each kind.
    """
    patterns = spans.groupBy("kind", "votes").count().toPandas()
    likely = {}
    for kind, group in patterns.groupby("kind"):
        votes = np.array([["-0+".index(v) - 1 for v in pattern] for pattern in group.votes])
        likely |= {(kind, pattern): p for pattern, p in zip(group.votes, label_model(votes, group["count"].to_numpy())[0])}
    order = Window.partitionBy("kind").orderBy(F.xxhash64("features", "votes"))
    sample = spans.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= SAMPLE_SPANS).toPandas()
    if sample.empty:
        return np.zeros(FEATURES)
    at = np.stack(sample.features)
    return fit_weights(at, np.array([likely[key] for key in zip(sample.kind, sample.votes)]))


def fit_weights(at: np.ndarray, target: np.ndarray, rounds: int = 400, rate: float = 0.5) -> np.ndarray:
    """Logistic regression of probabilities on rows of feature numbers, by adaptive gradient steps."""
    weights, seen = np.zeros(FEATURES), np.full(FEATURES, 1e-8)
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-weights[at].sum(1))) - target
        slope = np.bincount(at.ravel(), np.repeat(error, at.shape[1]), FEATURES) / len(at) + 1e-5 * weights
        seen += slope * slope
        weights -= rate * slope / np.sqrt(seen)
    return weights


def is_personal(features: Column, weights: np.ndarray) -> Column:
    """The classifier's decision on each list of features."""
    used = np.flatnonzero(weights)
    kept = dict(zip(used.tolist(), weights[used].tolist()))

    @F.arrow_udf("array<boolean>")
    def decide(batch: pa.Array) -> pa.Array:
        return pa.array([[sum(kept.get(f, 0.0) for f in one) >= 0 for one in of_text] for of_text in batch.to_pylist()],
                        pa.list_(pa.bool_()))

    return decide(features)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, exact, spans`` for every row of ``docs`` (``doc_id``, ``text``).

    Both are lists of ``kind, start, end`` in code points, ends exclusive, by kind as in ``KINDS`` and then by start.
    ``exact`` has the matches of the exact patterns; ``spans`` adds the candidates that the classifier accepts. A null
    or empty text has none. Repeated rows and null ids stay; other columns are ignored. Texts are read once: what is
    found is written to the shared folder, from which the classifier is trained and applied.
    """
    found = written(read_texts(docs), "personal-data")
    candidates = found.select(F.explode("spans").alias("s")).where("s.votes IS NOT NULL").select("s.*")
    weights = train(candidates.select("kind", "votes", "features"))
    exact, others = F.filter("spans", lambda s: s["votes"].isNull()), F.filter("spans", lambda s: s["votes"].isNotNull())
    decided = found.select("doc_id", exact.alias("exact"), others.alias("others")).withColumn(
        "accepted", F.when(F.size("others") > 0, is_personal(F.transform("others", lambda s: s["features"]), weights)))
    accepted = F.filter("others", lambda s, i: F.get("accepted", i))
    return decided.select("doc_id", in_order(F.col("exact")).alias("exact"), in_order(F.concat(
        "exact", F.when(F.size("others") > 0, accepted).otherwise(F.col("others")))).alias("spans"))


def in_order(spans: Column) -> Column:
    place = lambda s: F.array_position(F.lit(list(KINDS)), s["kind"]).cast("int")
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        place(s).alias("place"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.transform(ordered, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
