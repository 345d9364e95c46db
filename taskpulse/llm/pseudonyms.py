"""Format-preserving pseudonyms for personal numbers and dates.

Card numbers, phone numbers, social security numbers, IPv4 addresses and dates
that pass their checks are replaced by others of the same format, through a
keyed Feistel permutation.  Equal values get equal pseudonyms in every document
and different values different ones, so records stay linked while the key stays
secret.  The name in an e-mail address, which has no numeric format, becomes a
keyed hash.

Everything is a column expression: the text is split at the matches, and each
match is replaced on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
#: In this order; a match belongs to the first that fits it whole.  Domain names have at most 127 parts.
PATTERNS = {
    "email": r"(?<![\w.+-])[\w+-]++(?:\.[\w+-]++)*+@[A-Za-z0-9](?:[A-Za-z0-9-]*[A-Za-z0-9])?(?:\.[A-Za-z0-9-]++){0,125}\.[A-Za-z]{2,}",
    "date": r"(?<![\w.,/-])(?:\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2}|\d{1,2}\.\d{1,2}\.\d{4}|\d{2}/\d{2}/\d{4})(?:(?=T\d)|(?![\w/-]))",
    "ip": r"(?<![\w.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\.?\d)",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"(?<!\w)\+\d{1,3}(?:[ .-]?\(?\d{1,4}\)?){2,5}(?!\w)|(?<!\w)\(\d{3}\) ?\d{3}-\d{4}(?!\w)|(?<![\w-])\d{3}[-.]\d{3}[-.]\d{4}(?![\w-])",
}
#: Numbers side by side, up to a value of another kind.  Cards are looked for
#: inside, as only the check digit tells a card from the numbers around it.
_END = r"(?!\w|-(?!\d))"
PATTERNS["card"] = rf"(?<![\w-])(?=\d(?:[ -]?\d){{12}})\d++{_END}(?:[ -](?!{'|'.join(PATTERNS.values())})\d++{_END})*+"
#: The usual layouts of a card, from any number on (rows of years look alike), and any other grouping.
USUAL_CARD = r"(?<!\d)(?=((?:(?!19|20)\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|\d{4}[ -]\d{6}[ -]\d{5}|\d{13,19})(?!\d)))"
GROUPED_CARD = r"(?<![\w-])(\d(?:[ -]?\d){12,18})(?![\w-])"
#: Layouts of a date, by the pattern that tells them apart.
DATE_LAYOUTS = {
    r"^\d{4}-": "yyyy-MM-dd",
    r"^\d{4}/": "yyyy/MM/dd",
    r"^\d\d\.\d\d\.": "dd.MM.yyyy",
    r"^(?!\d\d\.\d\d\.)\d\d?\.": "d.M.yyyy",
    r"^\d\d/(?:0|1[0-2])": "dd/MM/yyyy",
    r"^\d\d/(?:1[3-9]|[23])": "MM/dd/yyyy",
}
#: Steps that almost surely lead to a day after the 12th, as three in five are.
DAY_STEPS = 60
#: The Gregorian calendar repeats after 146,097 days, which is 189 times 773.
FIRST_DAY, DAY_FACTORS = "1800-01-01", (189, 773)


def feistel(value: Column, high: Column, low: Column, secret: str, kind: str) -> Column:
    """A keyed permutation of the numbers below ``high * low``."""

    def mixed(other: Column, turn: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(secret), F.lit(kind), turn.cast("string"), other.cast("string")), 256)
        return F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")

    def turn(state: Column, i: Column) -> Column:
        a, b = state["a"], state["b"]
        return F.when(i % 2 == 0, F.struct(((a + mixed(b, i)) % high).alias("a"), b.alias("b"))).otherwise(
            F.struct(a.alias("a"), ((b + mixed(a, i)) % low).alias("b"))
        )

    high, low = high.cast("long"), low.cast("long")
    start = F.struct(((value - value % low) / low).cast("long").alias("a"), (value % low).alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda s: s["a"] * low + s["b"])


def _permuted_digits(digits: Column, secret: str, kind: str) -> Column:
    """Other digits of the same number, at most 18."""
    half = F.floor(F.length(digits) / 2)
    power = lambda n: F.rpad(F.lit("1"), (n + 1).cast("int"), F.lit("0")).cast("long")
    low = power(half)
    a, b = F.substr(digits, F.lit(1), F.length(digits) - half).cast("long"), F.right(digits, half).cast("long")
    high = power(F.length(digits) - half)
    permuted = feistel(a * low + F.coalesce(b, F.lit(0)), high, low, secret, kind)
    return F.lpad(permuted.cast("string"), F.length(digits), F.lit("0"))


def _luhn_sum(digits: Column) -> Column:
    """Luhn sum of a number whose last digit counts once."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        doubled = digit * 2
        return total + F.when(i % 2 == 0, digit).otherwise(F.when(doubled > 9, doubled - 9).otherwise(doubled))

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def _refilled(match: Column, digits: Column) -> Column:
    """``match`` with its digits replaced in order."""

    def put(state: Column, char: Column) -> Column:
        is_digit = char.between("0", "9")
        new = F.when(is_digit, F.substr(digits, state["at"], F.lit(1))).otherwise(char)
        return F.struct(F.concat(state["out"], new).alias("out"), (state["at"] + is_digit.cast("int")).alias("at"))

    return F.aggregate(F.split(match, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("at")), put, lambda s: s["out"])


def _with_cards(match: Column, secret: str) -> Column:
    """``kind``, ``value`` and ``n`` of numbers side by side, of which ``n`` are cards."""

    def is_card(card: Column) -> Column:
        digits = F.regexp_replace(card, "[^0-9]", "")
        return (_luhn_sum(digits) % 10 == 0) & (digits > "1")

    def put(state: Column, card: Column) -> Column:
        digits = F.regexp_replace(card, "[^0-9]", "")
        payload = _permuted_digits(F.substr(digits, F.lit(2), F.length(digits) - 2), secret, "card")
        payload = F.concat(F.substr(digits, F.lit(1), F.lit(1)), payload)
        check = F.pmod(-_luhn_sum(F.concat(payload, F.lit("0"))), F.lit(10)).cast("string")
        whole = F.concat(F.lit(r"(?<!\d)"), card, F.lit(r"(?!\d)"))
        value = F.regexp_replace(state["value"], whole, _refilled(card, F.concat(payload, check)))
        return F.struct(value.alias("value"), (state["n"] + F.regexp_count(state["value"], whole)).alias("n"))

    cards = F.concat(*[F.regexp_extract_all(match, F.lit(pattern), F.lit(1)) for pattern in (USUAL_CARD, GROUPED_CARD)])
    start = F.struct(match.alias("value"), F.lit(0).alias("n"))
    kind = lambda s: F.struct(F.when(s["n"] > 0, "card").alias("kind"), s["value"].alias("value"), s["n"].alias("n"))
    return F.aggregate(F.filter(F.array_distinct(cards), is_card), start, put, kind)


def _permuted_day(day: Column, secret: str) -> Column:
    """Another day of the calendar's cycle, both counted from its first."""
    return feistel(day, F.lit(DAY_FACTORS[0]), F.lit(DAY_FACTORS[1]), secret, "date")


def _date(day: Column) -> Column:
    return F.date_add(F.lit(FIRST_DAY).cast("date"), day.cast("int"))


def _pseudonym(match: Column, secret: str) -> Column:
    """``kind`` and replacement of one match, and how many values it held; no
    kind if a check fails."""
    digits = F.regexp_replace(match, "[^0-9]", "")

    name = F.substr(F.sha2(F.concat_ws("|", F.lit(secret), F.lower(F.substring_index(match, "@", 1))), 256), F.lit(1), F.lit(12))
    email = F.concat(F.lit("u"), name, F.lit("@"), F.substring_index(match, "@", -1))

    date = F.lit(None).cast("string")
    for start, layout in DATE_LAYOUTS.items():
        day = F.datediff(F.try_to_timestamp(match, F.lit(layout)).cast("date"), F.lit(FIRST_DAY).cast("date")).cast("long")
        moved = _permuted_day(day, secret)
        if layout == "MM/dd/yyyy":  # only days after the 12th tell this layout from the one before
            again = lambda d, _: F.when(F.dayofmonth(_date(d)) > 12, d).otherwise(_permuted_day(d, secret))
            moved = F.aggregate(F.sequence(F.lit(1), F.lit(DAY_STEPS)), moved, again)
        inside = day.between(0, DAY_FACTORS[0] * DAY_FACTORS[1] - 1)
        date = F.when(match.rlike(start), F.when(inside, F.date_format(_date(moved), layout))).otherwise(date)

    octets = F.transform(F.split(match, r"\."), lambda o: o.cast("long"))
    number = F.aggregate(octets, F.lit(0).cast("long"), lambda n, o: n * 256 + o)
    moved = feistel(number, F.lit(65536), F.lit(65536), secret, "ip")
    ip = F.concat_ws(".", *[F.shiftright(moved, s).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0)])
    ip = F.when(F.forall(octets, lambda o: o < 256), ip)

    area = F.substr(digits, F.lit(1), F.lit(3))
    ssn = F.when(~area.isin("000", "666") & (area < "900"), _refilled(match, _permuted_digits(digits, secret, "ssn")))

    country = F.when(match.startswith("+"), F.length(F.regexp_extract(match, r"^\+(\d{1,3}?)(?=[ .(-]|\d{7,}$)", 1))).otherwise(0)
    kept, rest = F.substr(digits, F.lit(1), country), F.substr(digits, country + 1, F.length(digits) - country)
    phone = F.when(F.length(digits).between(8, 15), _refilled(match, F.concat(kept, _permuted_digits(rest, secret, "phone"))))

    out = F.struct(F.lit(None).cast("string").alias("kind"), match.alias("value"), F.lit(0).alias("n"))
    out = F.when(match.rlike("^[0-9 -]{13,}$"), _with_cards(match, secret)).otherwise(out)
    found = {"email": email, "date": date, "ip": ip, "ssn": ssn, "phone": phone}
    for kind in reversed(found):
        is_kind = match.rlike(f"^(?:{PATTERNS[kind]})$")
        one = F.struct(F.lit(kind).alias("kind"), found[kind].alias("value"), F.lit(1).alias("n"))
        out = F.when(is_kind & found[kind].isNotNull(), one).otherwise(out)
    return out


def pseudonymise(docs: DataFrame, secret: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, the ``text`` with pseudonyms, and
    how many values of each kind it replaced (``n_email``, ``n_date``, ...).

    Numbers and dates that fail their check stay as they are.  A NULL text
    stays NULL with counts of zero.
    """
    pattern = "|".join(PATTERNS.values())
    text = F.col(text_col)
    rows = docs.select(
        F.col(id_col).alias("doc_id"), text.alias("text"), F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1)).alias("matches")
    )
    replaced = F.transform("matches", lambda m: _pseudonym(m, secret))
    rows = rows.withColumn("found", F.when(F.size("matches") > 0, replaced))
    gaps = F.split("text", pattern, -1)
    joined = F.concat_ws("", F.flatten(F.zip_with(gaps, F.col("found")["value"], lambda gap, value: F.array(gap, F.coalesce(value, F.lit(""))))))
    count = lambda kind: F.aggregate("found", F.lit(0), lambda n, f: n + F.when(f["kind"] == kind, f["n"]).otherwise(0))
    counts = [F.coalesce(count(kind), F.lit(0)).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return rows.select("doc_id", F.when(F.size("matches") > 0, joined).otherwise(F.col("text")).alias("text"), *counts)
