"""Format-preserving pseudonyms for personal data in texts.

A value is checked first (card numbers by their check digit, addresses by their octets, dates by
the calendar) and then permuted by a keyed Feistel network over the characters of its own format.
The same value gets the same pseudonym in every document, so links between documents survive,
and a pseudonym is again a valid value of its kind.  Everything is built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGITS = "0123456789"
HEX = "0123456789ABCDEF"
LOWER = "abcdefghijklmnopqrstuvwxyz0123456789"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
ROUNDS = 8
FIRST_DAY = "1900-01-01"

EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
ADDRESS = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)"
DATE = r"(?<![\w-])\d{4}-\d{2}-\d{2}(?![\w-])"
CARD = r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])"
SOCIAL = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
PHONE = r"(?<![\w-])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-])"
ACCESS_KEY = r"(?<!\w)AKIA[0-9A-Z]{16}(?!\w)"
VALUES = "|".join((EMAIL, ADDRESS, DATE, SOCIAL, PHONE, CARD, ACCESS_KEY))


def feistel(core: Column, alphabet: str, key: Column, kind: str) -> Column:
    """Permutes the strings of each length over ``alphabet``; every other round shifts one half by a hash of the other."""
    half = F.ceil(F.length(core) / 2).cast("int")

    def shifted(part: Column, other: Column, turn: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", key, F.lit(kind), turn.cast("string"), F.length(core).cast("string"), other), 256)

        def shift(char: Column, i: Column) -> Column:
            # four of the 64 digits of the hash for each character, from another place each time
            amount = F.conv(F.substring(digest, F.lit(1) + F.pmod(i * 4 + F.floor(i / 15), F.lit(60)).cast("int"), F.lit(4)), 16, 10).cast("int")
            return F.substring(F.lit(alphabet), (F.pmod(F.instr(F.lit(alphabet), char) - 1 + amount, F.lit(len(alphabet))) + 1).cast("int"), F.lit(1))

        return F.array_join(F.transform(F.filter(F.split(part, ""), lambda c: c != ""), shift), "")

    start = F.struct(F.substring(core, F.lit(1), half).alias("a"), F.substring(core, half + 1, F.length(core)).alias("b"))
    end = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, lambda s, turn: F.struct(s["b"].alias("a"), shifted(s["a"], s["b"], turn).alias("b")))
    return F.concat(end["a"], end["b"])


def laid_out(value: Column, core: Column, alphabet: str) -> Column:
    """``value`` with its characters of ``alphabet`` replaced, in order, by those of ``core``."""
    chars = F.filter(F.split(value, ""), lambda c: c != "")
    step = lambda s, c: F.when(F.instr(F.lit(alphabet), c) > 0, F.struct(F.concat(s["done"], F.substring(s["rest"], F.lit(1), F.lit(1))).alias("done"), F.substring(s["rest"], F.lit(2), F.length(s["rest"])).alias("rest"))).otherwise(F.struct(F.concat(s["done"], c).alias("done"), s["rest"].alias("rest")))
    return F.aggregate(chars, F.struct(F.lit("").alias("done"), core.alias("rest")), step)["done"]


def luhn(digits: Column) -> Column:
    """Sum of the digits after every second one from the right is doubled; 0 modulo 10 for a valid card number."""
    def worth(char: Column, i: Column) -> Column:
        d = char.cast("int")
        return F.when(i % 2 == 1, 2 * d - F.when(d > 4, 9).otherwise(0)).otherwise(d)

    return F.aggregate(F.transform(F.filter(F.split(F.reverse(digits), ""), lambda c: c != ""), worth), F.lit(0), lambda a, b: a + b) % 10


def only(value: Column, alphabet: str) -> Column:
    return F.regexp_replace(value, f"[^{alphabet}]", "")


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one value that matches ``VALUES``; null where the value fails its check."""
    digits = only(value, DIGITS)
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    octets = F.split(value, r"\.")
    packed = F.array_join(F.transform(octets, lambda o: F.lpad(F.hex(o.cast("long")), 2, "0")), "")
    mixed = feistel(packed, HEX, key, "address")
    address = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(7), F.lit(2)), lambda i: F.conv(F.substring(mixed, i, F.lit(2)), 16, 10)), ".")
    days = F.datediff(F.try_to_timestamp(value, F.lit("yyyy-MM-dd")).cast("date"), F.lit(FIRST_DAY).cast("date"))
    day = F.conv(feistel(F.lpad(F.hex(days.cast("long")), 4, "0"), HEX, key, "date"), 16, 10).cast("int")
    payload = feistel(F.substring(digits, F.lit(1), F.length(digits) - 1), DIGITS, key, "card")
    check = F.pmod(10 - luhn(F.concat(payload, F.lit("0"))), F.lit(10)).cast("string")
    local, domain = F.lower(F.substring_index(value, "@", 1)), F.substring_index(value, "@", -1)
    country = F.regexp_extract(value, r"^(\+\d{1,3}[ .-]?)?", 0)
    number = F.substring(value, F.length(country) + 1, F.length(value))
    return (F.when(value.contains("@"), F.concat(laid_out(local, feistel(only(local, "a-z0-9"), LOWER, key, "email"), LOWER), F.lit("@"), domain))
            .when(whole(ACCESS_KEY), F.concat(F.lit("AKIA"), feistel(F.substring(value, 5, 16), UPPER, key, "access key")))
            .when(whole(ADDRESS), F.when(F.forall(octets, lambda o: o.cast("int") < 256), address))
            .when(whole(DATE), F.when(days.between(0, 65535), F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), day), "yyyy-MM-dd")))
            .when(whole(SOCIAL), laid_out(value, feistel(digits, DIGITS, key, "social"), DIGITS))
            .when(whole(PHONE), F.concat(country, laid_out(number, feistel(only(number, DIGITS), DIGITS, key, "phone"), DIGITS)))
            .when(luhn(digits) == 0, laid_out(value, F.concat(payload, check), DIGITS)))


def pseudonymise(documents: DataFrame, key: str, text: str = "text", replaced: str = "n_replaced") -> DataFrame:
    """Replaces e-mail names, IP addresses, dates, social security, phone and card numbers and access keys in ``text``.

    Adds ``n_replaced``, the number of values replaced.  Values that fail their check stay, as do
    the domain of an e-mail address, the country code of a phone number and a text without any
    value.  Null texts stay null with 0 replaced; a column named as the new one is replaced.
    """
    if not key:
        raise ValueError("a key is needed")
    held = "_values"
    while held in documents.columns:
        held += "_"
    found = F.regexp_extract_all(text, F.lit(VALUES), F.lit(0))
    values = F.when(F.col(text).rlike("[0-9@]|AKIA"), F.transform(found, lambda v: F.struct(v.alias("old"), pseudonym(v, F.lit(key)).alias("new"))))
    parts = F.split(text, VALUES, -1)
    joined = F.array_join(F.transform(parts, lambda part, i: F.concat(part, F.coalesce(F.get(held, i)["new"], F.get(held, i)["old"], F.lit("")))), "")
    out = documents.withColumn(held, values)
    changed = F.size(F.filter(held, lambda v: v["new"].isNotNull()))
    return out.withColumns({replaced: F.when(F.size(held) > 0, changed).otherwise(0).cast("long"), text: F.when(F.size(held) > 0, joined).otherwise(F.col(text))}).drop(held)
