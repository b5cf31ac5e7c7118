"""Format-preserving pseudonyms for personal data, in built-in functions only.

Every value found is permuted by a Feistel network: its two halves take turns
shifting each other's characters by amounts that a keyed hash of the other
half gives. A digit stays a digit and a letter a letter, so the text keeps its
format; equal values get equal pseudonyms in all documents; and whoever holds
the key can undo it. Card numbers are checked first and get a valid check
digit again; dates are permuted among the days of 1900 to 2000 or of the century after.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 4
CARD = r"(?<![\w.])\d(?:[ -]?\d){12,18}(?![\w])"
#: International numbers, then national ones like (212) 555-0123 and 020 7946 0958, and social security numbers.
PHONE = (
    r"(?<![\w+])\+\d{1,3}[ -]?\(?\d{2,4}\)?(?:[ -]?\d{2,4}){2,4}(?!\w)"
    r"|(?<!\w)\(\d{3}\) ?\d{3}[ -]\d{4}(?![\w-])|(?<![\w.-])0\d{2,4} \d{3,4} \d{3,4}(?![\w-]| \d)|(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
)
#: Starts where no name character stands before and never goes back, so a long run of letters is read once.
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
ADDRESS = r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)"
DATE = r"(?<![\w-])(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\w-])"
SECRET = r"AKIA[0-9A-Z]{16}|(?:password|token|secret|api_key)\s?=\s?\"?[0-9A-Za-z]{12,}\"?"
ANY = "|".join((EMAIL, DATE, ADDRESS, SECRET, PHONE, CARD))
#: First day, and two factors of the number of days, of the two spans that dates may fall in.
CENTURIES = (("1900-01-01", 170, 217), ("2001-01-01", 92, 397))


def _hash(key: str, number: Column, text: Column) -> Column:
    return F.sha2(F.concat(F.lit(key + "|"), number.cast("string"), F.lit("|"), text), 256)


def _amount(digest: Column, place: Column) -> Column:
    """A number below 65536 for a place, from a hash used again every 16 places."""
    return F.conv(F.substring(digest, F.pmod(place, F.lit(16)) * 4 + 1, F.lit(4)), 16, 10).cast("int")


def _shift(text: Column, digest: Column) -> Column:
    """Each letter or digit moved on within its kind; other characters stay."""

    def one(character: Column, place: Column) -> Column:
        code, by = F.ascii(character), _amount(digest, place)
        moved = lambda first, size: F.char(F.lit(first) + F.pmod(code - first + by, F.lit(size)))
        return F.when(character.rlike("^[0-9]$"), moved(48, 10)).when(character.rlike("^[a-z]$"), moved(97, 26)).when(character.rlike("^[A-Z]$"), moved(65, 26)).otherwise(character)

    return F.array_join(F.transform(F.filter(F.split(text, ""), lambda c: c != ""), one), "")


def permute(text: Column, key: str) -> Column:
    """A keyed permutation of all texts of the same format."""
    half = (F.length(text) / 2).cast("int")
    start = F.struct(F.substring(text, F.lit(1), half).alias("a"), F.substring(text, half + 1, F.length(text)).alias("b"))

    def turn(state: Column, number: Column) -> Column:
        first = F.struct(_shift(state["a"], _hash(key, number, state["b"])).alias("a"), state["b"].alias("b"))
        second = F.struct(state["a"].alias("a"), _shift(state["b"], _hash(key, number, state["a"])).alias("b"))
        return F.when(number % 2 == 0, first).otherwise(second)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda state: F.concat(state["a"], state["b"]))


def _digit_sum(digits: Column, doubled: int) -> Column:
    """Sum of digits where every second one from the right counts twice, less 9 beyond 9."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - place, F.lit(1)).cast("int")
        twice = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == doubled, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def _refill(form: Column, digits: Column) -> Column:
    """The digits in the places that digits have in another text."""
    state = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))

    def put(done: Column, character: Column) -> Column:
        is_digit = character.rlike("^[0-9]$")
        text = F.concat(done["text"], F.when(is_digit, F.substring(digits, done["next"], F.lit(1))).otherwise(character))
        return F.struct(text.alias("text"), (done["next"] + is_digit.cast("int")).alias("next"))

    return F.aggregate(F.split(form, ""), state, put, lambda done: done["text"])


def _card(value: Column, key: str) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    middle = permute(F.substring(digits, F.lit(2), F.length(digits) - 2), key)
    body = F.concat(F.substring(digits, 1, 1), middle)
    check = F.pmod(-_digit_sum(body, 0), F.lit(10)).cast("string")
    return F.when(_digit_sum(digits, 1) % 10 == 0, _refill(value, F.concat(body, check))).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    country = F.regexp_extract(value, r"^\+\d{1,3}(?=[ (-])|^\+\d|^0", 0)
    rest = F.substring(value, F.length(country) + 1, F.length(value))
    return F.concat(country, _refill(rest, permute(F.regexp_replace(rest, "[^0-9]", ""), key)))


def _address(value: Column, key: str) -> Column:
    """Octets moved on among 0 to 255, the first pair and the second taking turns."""
    part = F.transform(F.split(value, r"\."), lambda octet: octet.cast("int"))

    def turn(state: Column, number: Column) -> Column:
        moving = lambda place: F.when(number % 2 == 0, place < 2).otherwise(place >= 2)
        other = F.array_join(F.when(number % 2 == 0, F.slice(state, 3, 2)).otherwise(F.slice(state, 1, 2)), ".")
        return F.transform(state, lambda octet, place: F.when(moving(place), F.pmod(octet + _amount(_hash(key, number, other), place), F.lit(256)).cast("int")).otherwise(octet))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), part, turn, lambda state: F.array_join(state, "."))


def _date(value: Column, key: str) -> Column:
    day = F.try_to_timestamp(value, F.lit("yyyy-MM-dd")).cast("date")

    def moved(number: Column, size: int, other: int) -> Column:
        """A Feistel network over the pair (day div other, day mod other)."""
        amount = lambda step, side: F.conv(F.substring(_hash(key, step, side.cast("string")), 1, 8), 16, 10).cast("long")

        def turn(state: Column, step: Column) -> Column:
            a = F.when(step % 2 == 0, F.pmod(state["a"] + amount(step, state["b"]), F.lit(size)).cast("int")).otherwise(state["a"])
            b = F.when(step % 2 == 1, F.pmod(state["b"] + amount(step, state["a"]), F.lit(other)).cast("int")).otherwise(state["b"])
            return F.struct(a.alias("a"), b.alias("b"))

        start = F.struct((number / other).cast("int").alias("a"), (number % other).alias("b"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda done: done["a"] * other + done["b"])

    out = value
    for first, size, other in CENTURIES:
        number = F.datediff(day, F.lit(first).cast("date"))
        inside = (number >= 0) & (number < size * other)
        out = F.when(inside, F.date_format(F.date_add(F.lit(first).cast("date"), moved(number, size, other)), "yyyy-MM-dd")).otherwise(out)
    return F.when(day.isNull(), value).otherwise(out)


def _secret(value: Column, key: str) -> Column:
    kept = F.regexp_extract(value, r"^(?:AKIA|\w+\s?=\s?\"?)", 0)
    return F.concat(kept, permute(F.substring(value, F.length(kept) + 1, F.length(value)), key))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value found in a text; values that fail their check stay."""
    local = F.substring_index(value, "@", 1)
    return (
        F.when(value.rlike(f"^(?:{EMAIL})$"), F.concat(permute(local, key), F.substring(value, F.length(local) + 1, F.length(value))))
        .when(value.rlike(f"^(?:{DATE})$"), _date(value, key))
        .when(value.rlike(f"^(?:{ADDRESS})$"), _address(value, key))
        .when(value.rlike(f"^(?:{SECRET})$"), _secret(value, key))
        .when(value.rlike(f"^(?:{PHONE})$"), _phone(value, key))
        .otherwise(_card(value, key))
    )


def pseudonymise(documents: DataFrame, key: str = "change-me") -> DataFrame:
    """The documents with a pseudonym in place of each personal value in text.

    Covers e-mail names, phone, social security and card numbers, IP addresses,
    ISO dates and secrets. All other columns and texts without such values stay
    as they are; null texts stay null.
    """
    text = F.col("text")
    pieces, values = F.split(text, ANY, -1), F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    changed = F.zip_with(pieces, F.transform(values, lambda value: pseudonym(value, key)), lambda piece, value: F.concat(piece, F.coalesce(value, F.lit(""))))
    return documents.withColumn("text", F.when(text.rlike(ANY), F.array_join(changed, "")).otherwise(text))
