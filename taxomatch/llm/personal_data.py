"""Personal data in texts, in DataFrame functions only.

Regular expressions propose spans, validators such as the Luhn and the mod-97
checksum confirm them, and words nearby raise or lower a span's score.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxomatch.llm.spans import bound, spans

FINDINGS = "array<struct<kind:string,start:bigint,end:bigint,score:double>>"
#: Characters on either side of a span in which words count, up to the next span of its kind.
NEARBY = 40
#: Score from which a span is reported if its kind is not certain by form alone.
REPORTED = 0.5
#: What a word nearby adds to a score or takes from it.
SUPPORT, DOUBT = 0.3, 0.2


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _has_digits(least: int, most: int) -> Callable[[Column], Column]:
    return lambda hit: F.length(_digits(hit)).between(least, most)


def passes_luhn(digits: Column) -> Column:
    """Every second digit from the right counts twice, less nine from ten up; the sum is a multiple of ten."""
    doubled = F.translate(digits, "0123456789", "0246813579")
    last = F.length(digits)
    total = F.aggregate(F.sequence(F.lit(1), last), F.lit(0), lambda sum_, i: sum_ + F.substring(F.when((last - i) % 2 == 0, digits).otherwise(doubled), i, F.lit(1)).cast("int"))
    return total % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Country and check digits moved to the end and letters read as 10 to 35, the number leaves 1 when divided by 97."""
    turned = F.split(F.concat(F.substring(account, 5, 99), F.substring(account, 1, 4)), "")

    def step(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code < 58, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(turned, F.lit(0), step) == 1


def _is_card(hit: Column) -> Column:
    digits = _digits(hit)
    return F.when(F.length(digits).between(12, 19), passes_luhn(digits)).otherwise(False)


@dataclass(frozen=True)
class Detector:
    """A kind of personal data: what it looks like, what confirms it, and which words nearby speak for or against it.

    A ``certain`` span is reported whatever its score, others from ``REPORTED`` on.
    """

    kind: str
    pattern: str
    valid: Callable[[Column], Column] | None
    score: float
    support: str
    doubt: str = "example|sample|beispiel|ejemplo|exemple"
    certain: bool = True


_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# A look-behind or a possessive quantifier keeps a long run of characters from being tried at each of its positions.
DETECTORS = (
    Detector("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", None, 0.9, "mail|contact|write|kontakt|contacto|adresse"),
    Detector("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda hit: hit.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"), 0.5, "ip|address|host|server|login|client", "version|release|section|chapter|build"),
    Detector("card", r"[0-9](?:[\x20-]?[0-9]){11,}+", _is_card, 0.6, "card|visa|mastercard|credit|debit|karte|tarjeta|carte", "order|isbn|tracking|serial|invoice"),
    Detector("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _has_digits(9, 15), 0.7, "phone|tel|call|mobile|fax|whatsapp|telefon|móvil|anruf"),
    Detector("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[0-9][A-Z0-9]{0,2})?)(?![A-Za-z0-9])", lambda hit: passes_mod_97(F.replace(hit, F.lit(" "), F.lit(""))), 0.8, "iban|account|bank|konto|cuenta|compte", certain=False),
    Detector("local_phone", r"(?<![\w+.-])(?<!\+[\x20().0-9-]{1,16})\(?0[0-9]{1,4}\)?(?:[\x20/.-]?[0-9]{2,4}){2,4}+(?!\w)", _has_digits(8, 12), 0.3, "phone|tel|call|mobile|fax|whatsapp|telefon|móvil|anruf", certain=False),
)


def _found_by(text: Column, d: Detector, place: int) -> Column:
    """Spans of one detector, each led by its start and the detector's place."""

    def hits(between: Column, matches: Column) -> Column:
        before, after = F.slice(between, F.lit(1), F.size(matches)), F.slice(between, 2, 2**31 - 1)
        return F.arrays_zip(matches.alias("hit"), spans(between, matches).alias("span"), before.alias("before"), after.alias("after"))

    found = F.struct(F.split(text, d.pattern, -1).alias("between"), F.regexp_extract_all(text, F.lit(d.pattern), F.lit(0)).alias("matches"))
    confirmed = bound(found, lambda x: hits(x["between"], x["matches"]))
    if d.valid:
        confirmed = F.filter(confirmed, lambda x: d.valid(x["hit"]))

    def scored(x: Column) -> Column:
        near = F.concat_ws(" ", F.substring(x["before"], -NEARBY, NEARBY), F.substring(x["after"], 1, NEARBY))
        score = F.lit(d.score) + F.when(near.rlike(rf"(?iuU)\b(?:{d.support})"), SUPPORT).otherwise(0.0) - F.when(near.rlike(rf"(?iuU)\b(?:{d.doubt})"), DOUBT).otherwise(0.0)
        return F.struct(x["span"]["start"].alias("start"), F.lit(place).alias("place"), x["span"]["end"].alias("end"), F.lit(d.kind).alias("kind"), F.round(F.least(score, F.lit(1.0)), 2).alias("score"))

    found = F.transform(confirmed, scored)
    found = found if d.certain else F.filter(found, lambda x: x["score"] >= REPORTED)
    none = F.array().cast("array<struct<start:bigint,place:int,end:bigint,kind:string,score:double>>")
    return F.when(text.rlike(d.pattern), found).otherwise(none)


def personal_data(text: Column, detectors: tuple[Detector, ...] = DETECTORS) -> Column:
    """Findings in ``text``: (kind, start, end, score) by start, then in the order of the detectors.

    Positions count code points from 0, the end is exclusive. A null text has
    none. Spans of one kind never overlap; those of different kinds may.
    """
    text = F.coalesce(text, F.lit(""))
    found = F.array_sort(F.concat(*[_found_by(text, d, i) for i, d in enumerate(detectors)]))
    return F.transform(found, lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"), x["score"].alias("score")))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and ``findings`` of every row of ``docs`` (doc_id, text). Rows may repeat or lack an id; other columns are left out."""
    return docs.select("doc_id", personal_data(F.col("text")).alias("findings"))
