"""Pseudonyms for personal data that keep its format, from DataFrame functions alone.

Card numbers that pass the Luhn check, telephone numbers, IPv4 addresses and dates
are permuted within their format by a keyed Feistel network, so that equal values stay
equal in every document and different ones stay different.  A card number gets a new
check digit; a telephone number keeps its country code and leading zero; a date becomes
another real date of 1900 to 2099, read day first where both orders make sense.  E-mail addresses, which
have no fixed format, become addresses made of a keyed digest.  What fails its check
is left alone.  Null and empty texts stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EMAIL = r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+"
#: Country codes, of one to three digits.
COUNTRY = r"\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
#: North America, France and Spain have numbers of one length; elsewhere it varies.
INTERNATIONAL = (
    r"\+1[ .-]?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])",
    r"\+3[34](?:[ .-]?\(0\))?(?:[ .-]?[0-9]){9}(?![0-9])",
    r"\+[2-9][0-9](?:[ ./()-]{0,2}[0-9]){6,12}(?![0-9])",
)
NATIONAL = (
    r"(?<!\w)(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}(?!\w)",
    r"(?<!\w)0[1-9](?:[ .-]?[0-9]{2}){4}(?!\w)",
    r"(?<!\w)\(?0[1-9](?:[ ./()-]{0,2}[0-9]){7,10}(?!\w)",
    r"(?<!\w)[6-9][0-9]{2}(?:(?:[ .-][0-9]{3}){2}|(?:[ .-][0-9]{2}){3})(?!\w)",
    r"(?<!\w)[89][0-9][ .-][0-9]{3}(?:[ .-][0-9]{2}){2}(?!\w)",
)
ADDRESS = r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])"
DATE = r"(?<![0-9-])(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}(?![0-9-])"
OTHER_DATES = tuple(rf"(?<![0-9./-])[0-9]{{1,2}}{x}[0-9]{{1,2}}{x}(?:19|20)[0-9]{{2}}(?![0-9])" for x in (r"\.", "/", "-"))
CARD_4_6_5 = r"(?<![0-9])[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}(?![0-9])"
CARD = r"(?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}(?![0-9])"
PRIVATE = "|".join((EMAIL, *INTERNATIONAL, ADDRESS, DATE, *OTHER_DATES, CARD_4_6_5, CARD, *NATIONAL))
ROUNDS = 10
#: Days from 1900-01-01 to 2099-12-31, as the product of two moduli.
DAYS = (17, 4297)


def feistel(value: Column, moduli: tuple[int | Column, int | Column], key: str, kind: str) -> Column:
    """A keyed permutation of the numbers under the product of two moduli."""
    m, n = moduli

    def noise(turn: Column, half: Column, modulus: int | Column) -> Column:
        digest = F.sha2(F.concat_ws("/", F.lit(key), F.lit(kind), turn.cast("string"), half.cast("string")), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") % modulus

    def turn(s: Column, k: Column) -> Column:
        a = (s["a"] + noise(k, s["b"], m)) % m
        return F.struct(a.alias("a"), ((s["b"] + noise(k + ROUNDS, a, n)) % n).alias("b"))

    start = F.struct(F.floor(value / n).cast("long").alias("a"), (value % n).alias("b"))
    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), start, turn, lambda s: s["a"] * n + s["b"])


def luhn_sum(digits: Column) -> Column:
    """The Luhn sum of a string of digits whose last one is the check digit."""
    doubled = F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)))
    return F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.get(doubled, d.cast("int")))),
        F.lit(0), lambda s, d: s + F.coalesce(d, F.lit(0)),
    )


def _in_format(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in turn, and everything else in place."""
    before = lambda i: F.length(F.regexp_replace(F.substring(value, F.lit(1), i + 1), "[^0-9]", ""))
    return F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(c.rlike("[0-9]"), F.substring(digits, before(i), F.lit(1))).otherwise(c)), "")


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of ``PRIVATE``, or the match itself if it fails its check."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    # Cards of 13 to 19 digits: the last 14 digits before the check digit are permuted, those before stay.
    payload = F.substring(digits, F.lit(1), F.length(digits) - 1)
    head = F.substring(payload, F.lit(1), F.greatest(F.length(payload) - 12, F.lit(0)))
    hidden = F.lpad(feistel(F.substring(payload, -12, 12).cast("long"), (10**6, 10**6), key, "card").cast("string"), 12, "0")
    body = F.concat(head, hidden)
    card = F.concat(body, ((10 - luhn_sum(F.concat(body, F.lit("0"))) % 10) % 10).cast("string"))
    # The same number with and without its country code gets the same new digits.
    plain = F.regexp_replace(value, "[^0-9+]", "")
    code = F.regexp_extract(plain, f"^(?:{COUNTRY})?0?", 0)
    own = F.substring(plain, F.length(code) + 1, F.length(plain))
    half = F.floor(F.length(own) / 2)
    sizes = tuple(F.pow(F.lit(10.0), n).cast("long") for n in (F.length(own) - half, half))
    phone = F.concat(F.replace(code, F.lit("+"), F.lit("")), F.lpad(feistel(own.cast("long"), sizes, key, "phone").cast("string"), F.length(own), "0"))
    octets = F.split(value, r"\.")
    number = F.aggregate(octets, F.lit(0).cast("long"), lambda s, x: s * 256 + x.cast("long"))
    other = feistel(number, (1 << 16, 1 << 16), key, "address")
    address = F.concat_ws(".", *(F.shiftright(other, k).bitwiseAND(F.lit(255)).cast("string") for k in (24, 16, 8, 0)))
    parts = F.split(value, "[./-]")
    first, second, third = (F.lpad(F.get(parts, F.lit(k)), 2 if k < 2 else 4, "0") for k in range(3))
    as_time = lambda text: F.try_to_timestamp(text, F.lit("yyyy-MM-dd"))
    day_first = as_time(F.concat_ws("-", third, second, first))
    iso = value.rlike("^[0-9]{4}-")
    real = F.when(iso, as_time(value)).otherwise(F.coalesce(day_first, as_time(F.concat_ws("-", third, first, second))))
    day = F.datediff(real, F.lit("1900-01-01").cast("date")).cast("long")
    date = F.date_add(F.lit("1900-01-01").cast("date"), feistel(day, DAYS, key, "date").cast("int"))
    ordered = F.when(day_first.isNotNull(), F.date_format(date, "dd/MM/yyyy")).otherwise(F.date_format(date, "MM/dd/yyyy"))
    ordered = F.when(F.length(value) < 10, F.regexp_replace(ordered, r"\b0", "")).otherwise(ordered)
    date = F.when(iso, date.cast("string")).otherwise(F.replace(ordered, F.lit("/"), F.regexp_extract(value, "[./-]", 0)))
    mail = F.concat(F.lit("user-"), F.substring(F.sha2(F.concat_ws("/", F.lit(key), F.lit("mail"), F.lower(value)), 256), 1, 16), F.lit("@example.com"))
    return (
        F.when(value.contains("@"), mail)
        .when(value.startswith("+"), _in_format(value, phone))
        .when(value.rlike(r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$"), F.when(F.forall(octets, lambda x: x.cast("int") < 256), address).otherwise(value))
        .when(value.rlike("^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}([./-])[0-9]{1,2}\\2(19|20)[0-9]{2})$"), F.coalesce(date, value))
        .when(F.length(digits) < 13, _in_format(value, phone))
        .when(F.length(digits).between(13, 19) & (luhn_sum(digits) % 10 == 0), _in_format(value, card))
        .otherwise(value)
    )


def with_pseudonyms(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with the personal data of ``text`` replaced; ``n_replaced`` counts the values."""
    found = docs.withColumn("_values", F.regexp_extract_all(text, F.lit(f"({PRIVATE})"), F.lit(1)))
    found = found.withColumn("_new", F.transform("_values", lambda v: pseudonym(v, key)))
    parts = F.transform(F.split(text, PRIVATE, -1), lambda p, i: F.concat(p, F.coalesce(F.get("_new", i), F.lit(""))))
    changed = F.size(F.filter(F.arrays_zip("_values", "_new"), lambda z: z["_values"] != z["_new"]))
    return (
        found.withColumn("n_replaced", F.when(F.col(text).isNull(), 0).otherwise(changed))
        .withColumn(text, F.when(F.size("_values") > 0, F.array_join(parts, "")).otherwise(F.col(text)))
        .drop("_values", "_new")
    )
