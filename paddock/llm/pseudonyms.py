"""Pseudonyms for personal data that keep its format.

Numbers, dates, addresses and secrets are found by pattern and checked where
they can be: card numbers by their check digit, dates by the calendar, network
addresses by their range. Each is replaced by another value of the same form
with a keyed Feistel permutation. Two halves of the value take turns: one is
shifted by amounts that a keyed hash draws from the other. Equal values get
equal pseudonyms in every document, different ones stay different, and only
the key's owner can tell which belongs to which.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

ROUNDS = 8
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
HEX = "0123456789abcdef"

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_EMAIL = r"(?<![\w.%+-])[\w.%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
_ADDRESS = rf"(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)"
_DATE = r"(?<![\d/.-])(?:\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4})(?![/.-]?\d)"
_SOCIAL = r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])"
_PHONE = r"(?:\+\d{1,3}[ .-]?)?\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}(?!\d)|(?<!\d)\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<![\d.-])\d{3}[ .-]\d{3}[ .-]\d{4}(?![.-]?\d)"
# Only the usual groups of digits, so that a number after the card is not drawn in.
_CARD = (r"(?<![\d-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{3}(?![./-]?\d))?|\d{4}[ -]\d{6}[ -]\d{4,5}"
         r"|\d{4}[ -]\d{4}[ -]\d{5}|\d{6}[ -]\d{13})(?!-?\d)")
_SECRET_NAME = r"""(?i:token|secret|passw(?:or)?d|api[_-]?key|access[_-]?key)["']?\s{0,3}[=:]\s{0,3}["']?"""
# Short values count if they have a digit, as words of prose may follow such a name.
_SECRET = rf"(?<={_SECRET_NAME})(?:[A-Za-z0-9_+/-]{{12,}}+|(?=[A-Za-z_+/-]{{0,10}}\d)[A-Za-z0-9_+/-]{{6,11}}+)"
# A secret comes first: its letters and digits may look like something else.
PERSONAL = "|".join((_SECRET, _EMAIL, _ADDRESS, _DATE, _SOCIAL, _PHONE, _CARD))

# Days from 1900 to 2099 are 17 times 4297, the sizes of a date's two halves.
FIRST_DAY, DAY_HALVES = "1900-01-01", (17, 4297)


def _digest(key: Column, turn: Column, kind: str, other: Column) -> Column:
    return F.sha2(F.concat_ws("|", key, turn.cast("string"), F.lit(kind), other), 256)


def _draw(digest: Column, at: Column) -> Column:
    """A number below 2**24 for each place, from a digest of 64 digits."""
    return F.conv(F.substring(digest, (at * 7) % 58 + 1, F.lit(6)), 16, 10).cast("int")


def permute_text(value: Column, key: Column, kind: str, alphabets: tuple[str, ...] = (DIGITS, LOWER, UPPER)) -> Column:
    """Permute the texts of each length, every character within its alphabet; characters of none stay."""
    def shifted(half: Column, digest: Column) -> Column:
        def one(char: Column, at: Column) -> Column:
            new = char
            for alphabet in alphabets:
                place = F.instr(F.lit(alphabet), char)
                moved = F.substring(F.lit(alphabet), (place - 1 + _draw(digest, at)) % len(alphabet) + 1, F.lit(1))
                new = F.when(place > 0, moved).otherwise(new)
            return new
        return F.array_join(F.transform(F.filter(F.split(half, ""), lambda char: char != ""), one), "")

    middle = F.floor(F.length(value) / 2).cast("int")
    halves = F.struct(F.substring(value, F.lit(1), middle).alias("a"), F.substring(value, middle + 1, F.length(value)).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, lambda held, turn: F.struct(
        held["b"].alias("a"), shifted(held["a"], _digest(key, turn, kind, held["b"])).alias("b")),
        lambda held: F.concat(held["a"], held["b"]))


def permute_number(value: Column, sizes: tuple[int, int], key: Column, kind: str) -> Column:
    """Permute the whole numbers below the product of two sizes."""
    halves = F.struct(*[part.cast("long").alias(name) for name, part in
                        (("a", F.floor(value / sizes[1])), ("b", value % sizes[1]), ("own", F.lit(sizes[0])), ("next", F.lit(sizes[1])))])
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, lambda held, turn: F.struct(
        held["b"].alias("a"),
        ((held["a"] + F.conv(F.substring(_digest(key, turn, kind, held["b"].cast("string")), 1, 12), 16, 10).cast("long")) % held["own"]).alias("b"),
        held["next"].alias("own"), held["own"].alias("next")),
        lambda held: held["a"] * sizes[1] + held["b"])


def _refill(layout: Column, characters: Column) -> Column:
    """Put characters in place of the layout's digits, leaving what separates them."""
    return F.aggregate(F.filter(F.split(layout, ""), lambda char: char != ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("at")), lambda held, char: F.when(
        char.rlike("[0-9]"), F.struct(F.concat(held["text"], F.substring(characters, held["at"], F.lit(1))).alias("text"), (held["at"] + 1).alias("at")))
        .otherwise(F.struct(F.concat(held["text"], char).alias("text"), held["at"].alias("at"))), lambda held: held["text"])


def _is_card(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _card(value: Column, digits: Column, key: Column) -> Column:
    # Three digits after four groups of four are a security code if the card is valid without them.
    first = F.substring(digits, 1, 16)
    own = F.when(value.rlike("^[0-9]{4}[ -]") & (F.length(digits) == 19) & _is_card(first), first).otherwise(digits)
    body = permute_text(F.substring(own, F.lit(1), F.length(own) - 1), key, "card", (DIGITS,))
    # The one-element array has the body worked out once for all ten check digits.
    new = F.transform(F.array(body), lambda body: F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(9)), lambda last: F.concat(body, last.cast("string"))), _is_card)[0])[0]
    return F.when(_is_card(own), _refill(value, F.concat(new, F.substring(digits, F.length(own) + 1, F.length(digits))))).otherwise(value)


def _address(value: Column, key: Column) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda part: part.cast("long"))
    number = permute_number(F.aggregate(parts, F.lit(0).cast("long"), lambda total, part: total * 256 + part), (1 << 16, 1 << 16), key, "address")
    return F.transform(F.array(number), lambda n: F.concat_ws(".", *[(F.shiftright(n, shift) % 256).cast("string") for shift in (24, 16, 8, 0)]))[0]


def _date(value: Column, key: Column) -> Column:
    first, new = F.to_date(F.lit(FIRST_DAY)), value
    for shape, pattern in ((r"^\d{4}-", "yyyy-MM-dd"), (r"^\d\d/", "MM/dd/yyyy"), (r"^\d\d\.", "dd.MM.yyyy")):
        day = F.datediff(F.try_to_date(value, pattern), first)
        moved = F.date_add(first, permute_number(day, DAY_HALVES, key, "date").cast("int"))
        new = F.when(value.rlike(shape), F.when(day.between(0, DAY_HALVES[0] * DAY_HALVES[1] - 1), F.date_format(moved, pattern)).otherwise(value)).otherwise(new)
    return new


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one value that ``PERSONAL`` found; values that fail their check stay."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    country = F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])", 0)
    phone = F.concat(country, _refill(F.substring(value, F.length(country) + 1, F.length(value)),
                                      permute_text(F.substring(digits, F.greatest(F.length(country), F.lit(1)), F.length(digits)), key, "phone", (DIGITS,))))
    user = F.regexp_extract(value, "^[^@]+", 0)
    return (F.when(value.contains("@"), F.concat(permute_text(user, key, "mail"), F.substring(value, F.length(user) + 1, F.length(value))))
            .when(whole(_ADDRESS), _address(value, key)).when(whole(_DATE), _date(value, key))
            .when(whole(_SOCIAL), _refill(value, permute_text(digits, key, "social", (DIGITS,))))
            .when(whole(_PHONE), phone).when(whole(_CARD), _card(value, digits, key))
            .when(value.rlike("^[0-9a-f]+$"), permute_text(value, key, "secret", (HEX,))).otherwise(permute_text(value, key, "secret")))


def pseudonymize(text: Column, key: str | Column) -> Column:
    """A text with all personal data replaced; null stays null, and a text without any stays as it is."""
    key = F.lit(key) if isinstance(key, str) else key
    found = F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0))
    between = F.split(text, PERSONAL, -1)
    # There is one text more than values: the last one has none after it.
    parts = F.zip_with(between, found, lambda before, value: F.struct(before.alias("before"), value.alias("value"), pseudonym(value, key).alias("new")))

    def replaced(part: Column) -> Column:
        # A secret may look like a number that fails its check, which is no reason to keep it.
        kept_secret = (part["new"] == part["value"]) & part["before"].rlike(f"{_SECRET_NAME}$")
        new = F.when(kept_secret, permute_text(part["value"], key, "secret")).otherwise(part["new"])
        return F.concat(part["before"], F.coalesce(new, F.lit("")))

    # Every value has a digit or an at sign, which is quick to see.
    return F.when(text.rlike("[0-9@=:]"), F.array_join(F.transform(parts, replaced), "")).otherwise(text)


def pseudonymize_column(docs: DataFrame, key: str | None = None, text: str = "text") -> DataFrame:
    """Replace personal data in one column; all rows and other columns stay as they are.

    Without a key a random one is drawn for this result, so nobody can undo the
    pseudonyms, and they are linked within the result alone.
    """
    return docs.withColumn(text, pseudonymize(F.col(text), key or secrets.token_hex(32)))


def pseudonymize_documents(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """The id and text of every document, with pseudonyms in place of personal data."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return pseudonymize_column(docs, key)
