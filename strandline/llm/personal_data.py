"""Personal data in texts: patterns propose spans, checksums confirm, context weighs.

Everything is built-in column functions. A pattern's matches and the gaps between them,
read alternately, give each match its place in the text. The patterns begin only where a
match can begin and never backtrack over a run, so long runs of digits or letters cost one
pass. Places count code points; ends are exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT = 40  # characters before a span in which its context words count
SPANS = "array<struct<start:int,rank:int,kind:string,end:int,score:double>>"


def digits_of(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def luhn(found: Column) -> Column:
    """Whether the digits of a card number pass the Luhn check."""
    digits = F.transform(F.split(F.reverse(digits_of(found)), ""), lambda d: d.cast("int"))
    weighed = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(weighed, F.lit(0), lambda s, d: s + d) % 10 == 0


def mod97(found: Column) -> Column:
    """Whether an international account number leaves 1 when divided by 97."""
    code = F.replace(found, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(code, F.lit(5), F.length(code)), F.substring(code, 1, 4))
    values = F.transform(F.split(turned, ""), lambda c: F.conv(c, 36, 10).cast("int"))
    return F.aggregate(values, F.lit(0), lambda r, v: (r * F.when(v > 9, 100).otherwise(10) + v) % 97) == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: ``hint`` is a cheap test that a text may hold some."""

    name: str
    hint: str
    pattern: str
    confirm: object
    score: float
    context: str


_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
KINDS = [
    Kind("email", "@",
         r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.9, "mail|contact|kontakt|correo|courriel"),
    Kind("ip", "[0-9]\\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda m: F.rlike(m, F.lit(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")), 0.6, "ip|host|server|address|adresse"),
    # A whole chain of 14 to 19 digits with single spaces or hyphens between them.
    Kind("card", "[0-9]",
         r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
         luhn, 0.7, "card|visa|credit|karte|carte|tarjeta|payment"),
    # The digits up to the last one of the run, 10 to 15 of them.
    Kind("phone", "\\+[0-9]",
         r"\+(?=(?:[ ().-]*+[0-9]){10,15}+(?![ ().-]*+[0-9]))[0-9][ ().0-9-]+[0-9]",
         lambda m: F.lit(True), 0.7, "phone|call|tel|mobil|fax"),
    Kind("iban", "[A-Z][A-Z][0-9][0-9]",
         r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+(?![A-Za-z0-9])",
         mod97, 0.8, "iban|account|konto|compte|cuenta|bank"),
]
BASE = 4  # the first kinds, whose spans form the digest


def spans_of(text: Column, kind: Kind, rank: int) -> Column:
    """The confirmed spans of one kind, leftmost first, without overlap."""
    none = F.array().cast(SPANS)
    pattern = F.lit(kind.pattern)

    def add(acc: Column, part: Column) -> Column:
        found, gap = part["found"], part["gap"]
        start = acc["at"] + F.length(gap)
        end = start + F.length(found)
        near = F.rlike(F.lower(F.right(gap, F.lit(CONTEXT))), F.lit(kind.context))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind.name).alias("kind"),
                        end.alias("end"), (F.lit(kind.score) + F.when(near, 0.1).otherwise(0.0)).alias("score"))
        return F.struct(end.alias("at"), F.when(
            kind.confirm(found), F.concat(acc["spans"], F.array(span).cast(SPANS))).otherwise(acc["spans"]).alias("spans"))

    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    parts = F.filter(F.arrays_zip(matches.alias("found"), F.split(text, kind.pattern).alias("gap")),
                     lambda p: p["found"].isNotNull())  # the last gap has no match after it
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(F.rlike(text, F.lit(kind.hint)),
                  F.aggregate(parts, start, add, lambda acc: acc["spans"])).otherwise(none)


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, found`` per row of ``docs``.

    ``found`` lists spans by start, then in the order of ``KINDS``, as structs of ``start``,
    ``rank`` (the place in ``KINDS``), ``kind``, ``end`` and ``score``. The score tells how
    sure a span is: that of its kind, raised by 0.1 when a context word comes shortly before
    it. A null or empty text has no spans. Spans of one kind don't overlap; those of two
    kinds can. Repeated rows are searched alike; other columns are ignored.
    """
    text = F.col("text")
    spans = F.array_sort(F.concat(*(spans_of(text, kind, rank) for rank, kind in enumerate(KINDS))))
    return (docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
            .select("doc_id", spans.alias("found")))


def span_list(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
