"""Format-preserving pseudonyms for personal data, in DataFrame expressions only.

Card numbers, phone and social security numbers, IPv4 addresses and
dates are permuted by a keyed Feistel network within their own format: digits
stay digits at their places, a card number keeps passing the Luhn check, a date stays
a date. Long numbers that fail the check are no card numbers and stay. Equal values get equal pseudonyms in all documents and
different values of a format different ones. An e-mail address becomes a keyed
hash at a reserved domain. An IBAN keeps its country and gets check digits that fit.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
# Dates from 1900-01-01 on, 365 * 200 days, so that two Feistel halves cover them exactly.
FIRST_DAY, DAY_HALVES = "1900-01-01", (365, 200)

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
EMAIL = r"(?<![\w.+-])[\w.+-]++@[\w-]+(?:\.[\w-]+)+"
ADDRESS = rf"(?<![\w.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\w|\.\d)"
DATE = r"(?<!\w)(?:\d{4}-\d\d-\d\d|\d\d?(?:/\d\d?/|\.\d\d?\.)\d{4})(?!\w)"
# With area code in brackets or cut off, international, ten digits, and with a leading zero.
PHONE = "|".join((
    r"(?<!\w)(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{3}[.-])\d{3,4}[ .-]\d{3,4}(?!\w)",
    r"(?<!\w)\+\d(?:[ .()/-]{0,2}\d){6,14}(?!\w)",
    r"(?<!\w)1?[2-9]\d\d(?: \d{3} \d{4}|\d{7})(?!\w)",
    r"(?<!\w)0[1-9](?:(?:[ .-]\d\d){4}|\d{8,9}|\d{0,3}[ /-]\d{3,4}[ -]?\d{3,4})(?!\w)",
    r"(?<!\w)\(0\d{1,4}\) ?\d{3,4}[ -]?\d{2,4}(?!\w)"))
IBAN = r"(?<!\w)[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?!\w|-\d)"
SOCIAL = r"(?<!\w)\d{3}-\d\d-\d{4}(?!\w)"
# Groups of digits that can hold a card number, next to which other numbers may stand.
NUMBER = r"(?<!\w)(?=(?:\d[ -]?){12})\d{4,}+(?!\w)(?:[ -](?!\d{4}-\d\d-\d\d)\d{4,}+(?!\w))*+(?:[ -]\d{1,3}(?![ -]?\d))?(?!\w)"
# The look at the first character spares most places the patterns for numbers.
ANY = f"{EMAIL}|(?=[0-9+(])(?:{'|'.join((ADDRESS, DATE, SOCIAL, PHONE, NUMBER))})|{IBAN}"


def _long(x: Column) -> Column:
    return F.coalesce(x.try_cast("long"), F.lit(0).cast("long"))


def _with(x: Column, make) -> Column:
    """`make(x)`, with x evaluated once."""
    return F.transform(F.array(x), make)[0]


def _feistel(a: Column, b: Column, size_a: Column, size_b: Column, tweak: Column) -> Column:
    """Permute the pairs (a, b) with a < size_a and b < size_b. Each round adds
    a keyed hash of one half to the other."""
    def shifted(x: Column, other: Column, size: Column, i: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", tweak, i, size_a, size_b, other), 256)
        return (x + F.conv(F.substring(digest, 1, 14), 16, 10).cast("long")) % size

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), F.struct(_long(a).alias("a"), _long(b).alias("b")),
        lambda s, i: F.struct(F.when(i % 2 == 1, shifted(s.a, s.b, size_a, i)).otherwise(s.a).alias("a"),
                              F.when(i % 2 == 0, shifted(s.b, s.a, size_b, i)).otherwise(s.b).alias("b")))


def _permuted_digits(digits: Column, tweak: Column) -> Column:
    """A string of up to 30 digits, permuted among those of its length."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    power = lambda n: F.rpad(F.lit("1"), n + 1, F.lit("0")).cast("long")
    new = _feistel(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest), power(half), power(rest), tweak)
    return F.concat(F.lpad(new.a.cast("string"), half, F.lit("0")), F.lpad(new.b.cast("string"), rest, F.lit("0")))


def _check_digit(digits: Column) -> Column:
    """The digit that makes the number pass the Luhn check."""
    at = F.sequence(F.lit(1), F.length(digits))
    value = lambda i: F.substring(digits, F.length(digits) - i + 1, F.lit(1)).cast("int")
    total = F.aggregate(at, F.lit(0), lambda s, i: s + F.when(i % 2 == 0, value(i)).otherwise(
        value(i) * 2 - F.when(value(i) > 4, 9).otherwise(0)))
    return (10 - total % 10) % 10


def _permuted_number(digits: Column, tweak: Column) -> Column:
    """Another number that passes the Luhn check."""
    new = _permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), tweak)
    return _with(new, lambda n: F.concat(n, _check_digit(n).cast("string")))


def _refill(value: Column, kept: Column, digits: Column) -> Column:
    """`value` with the digits after its first `kept` characters replaced."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("used"))
    char = lambda i: F.substring(value, i, F.lit(1))
    place = lambda i: (i > kept) & char(i).between("0", "9")
    return F.aggregate(F.sequence(F.lit(1), F.length(value)), start, lambda s, i: F.struct(
        F.concat(s.text, F.when(place(i), F.substring(digits, s.used + 1, F.lit(1))).otherwise(char(i))).alias("text"),
        (s.used + place(i).cast("int")).alias("used")), lambda s: s.text)


def _date_pseudonym(value: Column, tweak: Column) -> Column:
    """Another date in the same notation; what is no date in the range stays.
    The month comes first only where the day can't."""
    def notation(first: str, second: str) -> Column:
        wide = F.when(value.rlike(r"^\d\d\D\d\d\D"), f"{first * 2}/{second * 2}/yyyy").otherwise(f"{first}/{second}/yyyy")
        return F.when(value.rlike(r"^\d{4}-"), "yyyy-MM-dd").when(value.contains("."), F.replace(wide, F.lit("/"), F.lit("."))).otherwise(wide)

    read = lambda pattern: F.try_to_timestamp(value, pattern).cast("date")
    pattern = F.when(read(notation("d", "M")).isNotNull(), notation("d", "M")).otherwise(notation("M", "d"))
    a, b = DAY_HALVES
    start = F.lit(FIRST_DAY).cast("date")

    def moved(day: Column) -> Column:
        new = _feistel(F.floor(day / b), day % b, F.lit(a).cast("long"), F.lit(b).cast("long"), tweak)
        date = F.date_add(start, (new.a * b + new.b).cast("int"))
        return F.when(day.between(0, a * b - 1), F.call_function("date_format", date, pattern)).otherwise(value)

    return _with(F.datediff(read(pattern), start), moved)


def _rest_97(text: Column) -> Column:
    """The rest of a division by 97, where letters stand for 10 to 35."""
    def add(rest: Column, i: Column) -> Column:
        n = F.conv(F.substring(text, i, F.lit(1)), 36, 10).cast("int")
        return (rest * F.when(n > 9, 100).otherwise(10) + n) % 97
    return F.aggregate(F.sequence(F.lit(1), F.length(text)), F.lit(0), add)


def _account_pseudonym(value: Column, tweak: Column) -> Column:
    """`value` with another IBAN for the one it begins with, null without one.
    Groups after the IBAN can be words in capitals."""
    plain = lambda x: F.regexp_replace(x, " ", "")
    body = lambda x: F.substring(plain(x), F.lit(5), F.length(x))
    head = lambda x, n: F.substring(x, F.lit(1), F.lit(n))
    groups = F.split(value, " ")
    starts = F.transform(F.sequence(F.size(groups), F.lit(1), F.lit(-1)), lambda n: F.concat_ws(" ", F.slice(groups, F.lit(1), n)))
    valid = F.filter(starts, lambda x: F.length(plain(x)).between(15, 34) & (_rest_97(F.concat(body(x), head(x, 4))) == 1))

    def checked(new: Column) -> Column:
        check = 98 - _rest_97(F.concat(body(new), head(new, 2), F.lit("00")))
        return F.concat(head(new, 2), F.lpad(check.cast("string"), 2, "0"), F.substring(new, F.lit(5), F.length(new)))

    def moved(old: Column) -> Column:
        new = _refill(old, F.lit(4), _permuted_digits(F.regexp_replace(body(old), "[^0-9]", ""), tweak))
        return F.concat(_with(new, checked), F.substring(value, F.length(old) + 1, F.length(value)))

    return F.get(F.transform(F.slice(valid, 1, 1), moved), F.lit(0))


def _cards_replaced(value: Column, tweak: Column) -> Column:
    """`value` with other card numbers for those in it: the whole value or
    some of its groups, with 12 (groups: 13) to 19 digits that pass the Luhn check."""
    digits = lambda x: F.regexp_replace(x, "[^0-9]", "")

    def valid(numbers: Column, least: int) -> Column:
        passes = lambda d: F.substring(d, F.length(d), F.lit(1)) == _check_digit(F.substring(d, F.lit(1), F.length(d) - 1)).cast("string")
        return F.filter(numbers, lambda x: F.length(digits(x)).between(least, 19) & passes(digits(x)))

    groups = [F.regexp_extract_all(value, F.lit(rf"(?<!\w)(?=(\d+(?:[ -]\d+){{{n}}})(?!\w))"), F.lit(1)) for n in (4, 3, 2, 1, 0)]
    return F.aggregate(F.concat(valid(F.array(value), 12), valid(F.concat(*groups), 13)), value, lambda text, card: F.replace(
        text, card, _refill(card, F.lit(0), _permuted_number(digits(card), tweak))))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value."""
    tweak = F.lit(key)
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    digits = F.regexp_replace(value, "[^0-9]", "")
    octet = lambda i: _long(F.element_at(F.split(value, r"\."), i))
    pair = F.lit(1 << 16).cast("long")
    moved = lambda: _feistel(octet(1) * 256 + octet(2), octet(3) * 256 + octet(4), pair, pair, tweak)
    address = F.transform(F.array(moved()), lambda n: F.concat_ws(
        ".", F.floor(n.a / 256), n.a % 256, F.floor(n.b / 256), n.b % 256))[0]
    country = F.regexp_extract(value, r"^\+\d{1,3}(?=\D)|^\+\d", 0)
    local = F.substring(digits, F.greatest(F.length(country), F.lit(1)), F.length(digits))
    return (F.when(value.contains("@"), F.concat(F.lit("user-"), F.substring(
                F.sha2(F.concat_ws(":", tweak, F.lower(value)), 256), 1, 12), F.lit("@example.invalid")))
            .when(whole(ADDRESS), address)
            .when(value.rlike("^[A-Z]"), F.coalesce(_account_pseudonym(value, tweak), _cards_replaced(value, tweak)))
            .when(whole(DATE), _date_pseudonym(value, tweak))
            .when(whole(SOCIAL) | whole(PHONE), _refill(value, F.length(country), _permuted_digits(local, tweak)))
            .otherwise(_cards_replaced(value, tweak)))


def secret_key() -> str:
    """The key that PSEUDONYM_KEY holds. Without one, a new random key: equal
    values then stay linked within a run, but not from one run to the next."""
    return os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)


def pseudonymise(docs: DataFrame, key: str, counted: str | None = None) -> DataFrame:
    """`docs` with pseudonyms in `text`; other columns and null texts stay as
    they are. `key` selects the permutation; whoever knows it can reverse it.
    `counted` names a column to add with the number of values replaced."""
    columns = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    # Every pattern needs a digit or an @, so most texts end at this short look.
    values = F.when(F.col("text").rlike("[0-9@]"), F.regexp_extract_all("text", F.lit(ANY), 0))
    found = docs.withColumn("text", F.struct("text", values.alias("values")))
    found = found.withColumn("text", F.struct("text.text", F.transform("text.values", lambda v: F.struct(
        v.alias("old"), F.coalesce(pseudonym(v, key), F.lit("")).alias("new"))).alias("values")))
    gaps = F.split(F.col("text.text"), ANY, -1)
    new = F.array_join(F.zip_with(gaps, "text.values", lambda gap, v: F.concat(gap, F.coalesce(v.new, F.lit("")))), "")
    text = F.when(F.size("text.values") > 0, new).otherwise(F.col("text.text")).alias("text")
    by_name = dict(zip([c for c in docs.columns if c != "text"], columns)) | {"text": text}
    changed = F.size(F.filter("text.values", lambda v: v.old != v.new))
    extra = [F.greatest(changed, F.lit(0)).alias(counted)] if counted else []
    return found.select(*[by_name[c] for c in docs.columns], *extra)


def pseudonymised_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with pseudonyms for personal data, and how many each has."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return pseudonymise(docs, secret_key(), counted="n_replaced")
