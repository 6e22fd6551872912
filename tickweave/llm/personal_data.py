"""Personal data: patterns propose spans, checksums confirm, context moves their score.

Everything runs as SQL expressions.  Each pattern brackets its matches with a
mark; cutting the text at the marks gives the matches and, from the lengths of
the parts, their places.  The patterns start only where a run of their first
characters starts, and their repetitions never give characters back, so that
matching takes linear time and constant stack on any text.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARK = "\x01"
#: Characters before and after a match in which context words count.
NEARBY = 40
#: Elements that a walk over matches handles at a time.
CHUNK = 128
#: Points that a span needs, and what words near it add or take.  A word for a
#: kind outweighs one against it: better to mask too much than to leave a number.
THRESHOLD, RAISE, LOWER = 50, 40, 20


class Kind(NamedTuple):
    """A sort of personal data."""

    name: str
    needs: str  # signs of which a text must hold one: a quick test before the pattern
    pattern: str
    valid: Callable[[Column], Column]
    context: str | None = None  # words that raise the score; None: context does not count
    replacement: str = ""
    score: int = 100  # points without any context
    ahead: bool = False  # the pattern looks ahead at its first group and passes nothing: a false match hides no later one


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _ip(match: Column) -> Column:
    """Each part is 255 at most, leading zeros aside."""
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
    return match.rlike(rf"^{part}(?:\.{part}){{3}}$")


def _card(match: Column) -> Column:
    return F.length(_digits(match)).between(14, 19) & F.call_function("luhn_check", _digits(match))


def _phone(match: Column) -> Column:
    return F.length(_digits(match)).between(10, 15)


def _iban(match: Column) -> Column:
    """ISO 7064 mod 97: country and check digits to the end, letters as 10 to 35, remainder 1."""
    plain = F.upper(F.regexp_replace(match, " ", ""))
    signs = F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), "(?!^)(?!$)")

    def step(rest: Column, sign: Column) -> Column:
        value = F.when(sign.rlike("[0-9]"), F.ascii(sign) - 48).otherwise(F.ascii(sign) - 55)
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(signs, F.lit(0), step) == 1


#: Countries by the length of their account numbers (IBAN), those outside the official register included.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _iban_pattern() -> str:
    """Each country's number ends at its own length, whatever word comes next."""
    numbers = "|".join(f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, codes in IBAN_LENGTHS.items())
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?=({numbers})(?![A-Za-z0-9]))"


#: What other numbers are called.
OTHER_NUMBERS = "order|invoice|lot|part|article|item|serial|model|isbn|bestellung|rechnung|artikel|commande|facture|pedido|factura"


def _anything(match: Column) -> Column:
    return F.lit(True)


#: The first four are the base kinds; they need no context.
KINDS = [
    Kind("email", "@", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", _anything, None, "<EMAIL>"),
    Kind("ip", "0-9", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _ip, None, "<IP>"),
    Kind("card", "0-9", r"[0-9](?:[ -]?[0-9])++", _card, None, "<CARD>"),
    Kind("phone", "+", r"\+[0-9][ ().0-9-]+[0-9]", _phone, None, "<PHONE>"),
    Kind("iban", "0-9", _iban_pattern(), _iban, None, "<IBAN>", ahead=True),
    Kind("local_phone", "0-9", r"(?<![0-9+(-])\(?[0-9]{2,5}\)?[ /-][0-9](?:[ -]?[0-9]){4,10}+(?![0-9])", lambda m: F.length(_digits(m)).between(7, 12), "phone|tel|call|mobile|fax|telefon|téléphone|teléfono|móvil|handy", "<PHONE>", 30),
    Kind("id_number", "0-9", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", _anything, "ssn|social security|id number|passport|ausweis|sécurité sociale|dni|pasaporte", "<ID>", 50),
    Kind("secret", "=:K", r"(?i)(?<![A-Za-z0-9])(?:(?:password|passwd|secret|token|api_key)\s?[=:]\s?[\"']?[A-Za-z0-9_/+.-]{8,}+[\"']?|(?-i:AKIA[A-Z0-9]{16})(?![A-Za-z0-9]))", _anything, None, "<SECRET>"),
]
BASE_KINDS = [k.name for k in KINDS[:4]]


def mark_kind(text: Column, kind: Kind) -> Column:
    """The text with a mark before and after each match.

    If context counts, a copy of what follows the match, up to NEARBY characters
    and not ending inside a word, stands before it between marks.
    """
    if kind.context:
        follows = rf"(?s:(?=(.{{0,{NEARBY}}}(?:(?<!\p{{L}})|(?!\p{{L}})))))"
        return F.regexp_replace(text, kind.pattern + follows, f"{MARK}$1{MARK}$0{MARK}")
    return F.regexp_replace(text, kind.pattern, f"{MARK}${int(kind.ahead)}{MARK}")


def _score(kind: Kind, nearby: Column) -> Column:
    """Points of a match whose surroundings are `nearby`."""

    def holds(words: str) -> Column:
        return nearby.rlike(rf"(?i)(?<=\P{{L}})(?:{words})(?!\p{{L}})")

    return F.lit(kind.score) + F.when(holds(kind.context), RAISE).otherwise(0) - F.when(holds(OTHER_NUMBERS), LOWER).otherwise(0)


def in_chunks(values: Column) -> Column:
    """An array that is not empty, cut into arrays of up to CHUNK elements.

    Growing an array copies it each time; a walk that grows one short array per
    chunk takes linear time on texts with any number of matches.
    """
    last = lambda all_: F.floor((F.size(all_) - 1) / CHUNK).cast("int")
    cut = lambda all_: F.transform(F.sequence(F.lit(0), last(all_)), lambda i: F.slice(all_, i * CHUNK + 1, F.lit(CHUNK)))
    return F.flatten(F.transform(F.array(values), cut))


def find_kind(marked: Column, kind: Kind) -> Column:
    """Spans of one kind, from a text marked by `mark_kind`."""
    parts = F.split(marked, MARK, -1)
    empty = F.array().cast("array<struct<start:int,end:int,kind:string>>")
    # `before` holds one character more than counts, to show whether a word starts after it.
    start = [F.lit(0).alias("at"), F.lit(0).alias("part"), F.lit(" ").alias("before"), F.lit("").alias("follows")]
    width = 3 if kind.context else 2

    def step(state: Column, part: Column) -> Column:
        place = state["part"] % width
        copied = place == 1 if kind.context or kind.ahead else F.lit(False)  # stands in the text a second time
        end = state["at"] + F.length(part)
        good = (place == width - 1) & F.coalesce(kind.valid(part), F.lit(False))
        before, follows = state["before"], state["follows"]
        if kind.context:
            good = good & (_score(kind, F.concat(before, F.lit(" "), follows)) >= THRESHOLD)
            before = F.when(copied, before).otherwise(F.right(F.concat(before, part), F.lit(NEARBY + 1)))
            follows = F.when(copied, part).otherwise("")
        span = F.struct(state["at"].alias("start"), end.alias("end"), F.lit(kind.name).alias("kind"))
        return F.struct(
            F.when(copied, state["at"]).otherwise(end).alias("at"),
            (state["part"] + 1).alias("part"),
            before.alias("before"),
            follows.alias("follows"),
            F.when(good, F.array_append(state["found"], span)).otherwise(state["found"]).alias("found"),
        )

    def walk(state: Column, chunk: Column) -> Column:
        """The state after a chunk; `found` gains the chunk's spans as one element."""
        place = [state[c].alias(c) for c in ("at", "part", "before", "follows")]
        done = lambda s: F.struct(*[s[c].alias(c) for c in ("at", "part", "before", "follows")], F.array_append(state["found"], s["found"]).alias("found"))
        return F.aggregate(chunk, F.struct(*place, empty.alias("found")), step, done)

    none = F.array().cast("array<array<struct<start:int,end:int,kind:string>>>")
    found = F.aggregate(in_chunks(parts), F.struct(*start, none.alias("found")), walk, lambda state: F.flatten(state["found"]))
    return F.when(F.contains(marked, F.lit(MARK)), found).otherwise(empty)


def find_personal_data(docs: DataFrame, text: str = "text", kinds: list[Kind] = KINDS) -> DataFrame:
    """`docs` with `spans`, an array of start, end and kind, for each text.

    Places count code points from 0, the end is exclusive.  Spans are sorted by
    start, then by the order of `kinds`; spans of different kinds may overlap.
    Null and empty texts have none, repeated rows equal ones.  A column `spans`
    in `docs` is replaced.
    """
    plain = F.replace(F.coalesce(F.col(text), F.lit("")), F.lit(MARK), F.lit("\x02"))  # no pattern matches either sign
    holds = {n: F.contains("__plain", F.lit(n)) if len(n) == 1 else F.col("__plain").rlike(f"[{n}]") for n in {k.needs for k in kinds}}
    tested = docs.select("*", plain.alias("__plain")).select("*", *[test.alias(f"__holds {n}") for n, test in holds.items()])
    mark = [F.when(F.col(f"`__holds {k.needs}`"), mark_kind(F.col("__plain"), k)).otherwise("").alias(f"__{k.name}") for k in kinds]
    marked = tested.select(*docs.columns, *mark)
    found = marked.select(*docs.columns, *[find_kind(F.col(f"__{k.name}"), k).alias(f"__{k.name}") for k in kinds])
    order = F.create_map(*[x for i, k in enumerate(kinds) for x in (F.lit(k.name), F.lit(i))])
    spans = F.array_sort(F.transform(F.concat(*[F.col(f"__{k.name}") for k in kinds]), lambda s: F.struct(s["start"], order[s["kind"]].alias("rank"), s["end"], s["kind"])))
    return found.withColumn("spans", F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"]))).select(*[c for c in docs.columns if c != "spans"], "spans")


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def mask_personal_data(docs: DataFrame, text: str = "text", kinds: list[Kind] = KINDS) -> DataFrame:
    """`docs` with each span of its texts replaced by its kind's placeholder.

    Of overlapping spans the earliest, then the first kind, names the
    placeholder and the whole stretch goes.  Other columns and the rest of the
    text stay as they are; null stays null.
    """
    names = F.create_map(*[x for k in kinds for x in (F.lit(k.name), F.lit(k.replacement))])
    found = find_personal_data(docs.withColumn("__all", F.struct("*")), text, kinds)
    source = F.col(text)

    def step(state: Column, span: Column) -> Column:
        between = F.substring(state["text"], state["at"] + 1, span["start"] - state["base"] - state["at"])
        parts = F.concat(state["parts"], F.array(between, names[span["kind"]]))
        return F.struct(
            state["text"].alias("text"),
            state["base"].alias("base"),
            F.greatest(state["at"], span["end"] - state["base"]).alias("at"),
            F.when(span["start"] >= state["base"] + state["at"], parts).otherwise(state["parts"]).alias("parts"),
        )

    def walk(state: Column, chunk: Column) -> Column:
        """Masks a chunk's stretch of the text, which is cut out first: finding a place takes time by its distance."""
        end = F.array_max(F.transform(chunk, lambda s: s["end"]))
        stretch = F.substring(source, state["at"] + 1, F.greatest(end - state["at"], F.lit(0)))
        begin = F.struct(stretch.alias("text"), state["at"].alias("base"), F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
        done = lambda s: F.struct((s["base"] + s["at"]).alias("at"), F.array_append(state["parts"], F.array_join(s["parts"], "")).alias("parts"))
        return F.aggregate(chunk, begin, step, done)

    def finish(state: Column) -> Column:
        return F.concat(F.array_join(state["parts"], ""), F.substring(source, state["at"] + 1, F.length(source)))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    masked = F.when(F.size("spans") > 0, F.aggregate(in_chunks(F.col("spans")), start, walk, finish)).otherwise(source)
    return found.select(masked.alias("__masked"), "__all").select("__all.*", "__masked").withColumn(text, F.col("__masked")).drop("__masked")
