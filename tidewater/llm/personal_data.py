"""Personal data replaced by pseudonyms of the same format, with built-in column expressions only.

A keyed Feistel network permutes each value within its format: a card number becomes another number
with a valid check digit, a date another date, an address another address.  Equal values get equal
pseudonyms in every document, so records stay linked, and different values stay different.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.columns import let
from tidewater.sources.tables import read_table

ROUNDS = 8
#: Days from 1900-01-01 to 2099-12-31: 17 times 4297.
FIRST_DAY, DAY_UNITS = "1900-01-01", (17, 4297)

OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})*\.[A-Za-z]{2,24}"
ADDRESS = rf"(?<![0-9.]){OCTET}(?:\.{OCTET}){{3}}(?!\.?[0-9])"
DATE = r"(?<![0-9-])(?:19|20)[0-9]{2}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])(?![0-9-])"
PHONE = r"(?<![0-9A-Za-z])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])|(?<![0-9A-Za-z])\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){3,4}(?![0-9])"
SOCIAL = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
#: Cards in groups of 4, 6 and 4 or 5 digits, and in groups of four.  Further groups of four may belong to another card, but not to a date or an address.
SIXES = "(?:[0-9]{4} [0-9]{6} [0-9]{4,5}|[0-9]{4}-[0-9]{6}-[0-9]{4,5})(?![0-9])"
FOURS = "(?:" + "|".join(rf"[0-9]{{4}}(?:{s}[0-9]{{4}}){{3}}(?![0-9])(?:{s}(?!{SIXES})[0-9]{{4}}(?![.-]?[0-9]))*(?:{s}[0-9]{{3}}(?![ .-]?[0-9]))?" for s in " -") + ")"
LAID_OUT = f"(?:{FOURS}|{SIXES}|[0-9]{{13,19}}(?![0-9]))"
#: Digits in other groups count as one number up to where a usual layout begins.
CARD = rf"(?<![0-9])(?:{LAID_OUT}|[0-9](?:[ -]?(?!(?<![0-9]){LAID_OUT})[0-9]){{12,18}}(?![0-9]))"
ACCOUNT = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
SECRET_NAME = "(?i:password|passwd|token|secret(?:[_-]?key)?|api[_-]?key)"
#: Access keys, and what follows a secret's name: any characters in quotes, or a run of usual ones.
SECRET = rf"(?<![A-Za-z0-9])AKIA[0-9A-Z]{{16}}(?![A-Za-z0-9])|(?<={SECRET_NAME}[\"']? {{0,2}}[=:] {{0,2}})(?:\"[^\"\n]{{8,}}\"|'[^'\n]{{8,}}'|[A-Za-z0-9_/+-]{{8,}})"
ANY = "|".join([EMAIL, SECRET, ADDRESS, DATE, PHONE, SOCIAL, CARD, ACCOUNT])


def permuted(units: Column, sizes: Column, key: str) -> Column:
    """A keyed permutation of arrays of numbers, where number i lies from 0 to ``sizes[i]`` - 1 before and after.

    In each round one half of the numbers is moved on, within its sizes, by a keyed hash of the other half.
    """
    half = F.floor((F.size(sizes) + 1) / 2).cast("int")

    def one(state: Column, number: Column) -> Column:
        first = number % 2 == 0
        other = F.filter(state, lambda _, i: (i >= half) == first)
        digest = F.sha2(F.concat_ws(",", F.lit(key), number.cast("string"), F.array_join(sizes.cast("array<string>"), ","), F.array_join(other.cast("array<string>"), ",")), 256)

        def moved(d: Column) -> Column:
            return F.transform(state, lambda x, i: F.when((i < half) == first, F.pmod(x + F.pmod(F.xxhash64(d, i), F.get(sizes, i)), F.get(sizes, i))).otherwise(x))

        return let(digest, moved)

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), units.cast("array<bigint>"), one)


def permuted_characters(value: Column, key: str) -> Column:
    """Letters and digits of ``value`` permuted within a-z, A-Z and 0-9; other characters stay.

    Only letters and digits enter the permutation, so a value gets the same ones however it is laid out.
    """

    def base(c: Column) -> Column:
        return F.when(c.rlike("[0-9]"), 48).when(c.rlike("[a-z]"), 97).when(c.rlike("[A-Z]"), 65)

    def moved(plain: Column) -> Column:
        sizes = F.transform(plain, lambda c: F.when(c.rlike("[0-9]"), 10).otherwise(26).cast("bigint"))
        units = F.transform(plain, lambda c: (F.ascii(c) - base(c)).cast("bigint"))
        return F.zip_with(plain, permuted(units, sizes, key), lambda c, x: F.char(x + base(c)))

    def laid_out(done: Column) -> Column:
        def step(state: Column, c: Column) -> Column:
            plain = c.rlike("[0-9A-Za-z]")
            shown = F.when(plain, F.get(done, state["next"])).otherwise(c)
            return F.struct(F.concat(state["text"], shown).alias("text"), (state["next"] + plain.cast("int")).alias("next"))

        return F.aggregate(F.split(value, ""), F.struct(F.lit("").alias("text"), F.lit(0).alias("next")), step, lambda state: state["text"])

    return let(let(F.filter(F.split(value, ""), lambda c: c.rlike("[0-9A-Za-z]")), moved), laid_out)


def luhn(digits: Column) -> Column:
    """Sum of the Luhn check over a string of digits, the last one being the check digit."""
    weighted = F.transform(F.reverse(F.split(digits, "")), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.get(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int"))))
    return F.aggregate(weighted, F.lit(0), lambda total, x: total + x)


def is_account(value: Column) -> Column:
    """Whether the check digits of an international account number hold."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), "")
    number = lambda c: F.when(c.rlike("[0-9]"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    return F.aggregate(turned, F.lit(0), lambda rest, c: (rest * F.when(c.rlike("[0-9]"), 10).otherwise(100) + number(c)) % 97) == 1


def account(value: Column, key: str) -> Column:
    """Another account number of the same country, with check digits that hold."""
    body = permuted_characters(F.substring(value, 5, 60), key)

    def checked(rest: Column) -> Column:
        tries = F.transform(F.sequence(F.lit(2), F.lit(98)), lambda n: F.concat(F.substring(value, 1, 2), F.lpad(n.cast("string"), 2, "0"), rest))
        return F.filter(tries, is_account)[0]

    return let(body, checked)


def card(value: Column, key: str) -> Column:
    """Another number of the same layout whose last digit is the right check digit."""
    body = permuted_characters(F.regexp_replace(value, "[0-9]$", ""), key)
    return let(body, lambda b: F.concat(b, F.pmod(-luhn(F.concat(F.regexp_replace(b, "[^0-9]", ""), F.lit("0"))), F.lit(10)).cast("string")))


def cards(value: Column, key: str) -> Column:
    """Groups of four digits with each valid card number among them replaced; other groups stay."""
    mark = F.substring(value, 5, 1)

    def scanned(groups: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            four = F.array_join(F.slice(groups, i + 1, F.lit(4)), " ")
            valid = (F.length(four) == 19) & (luhn(F.replace(four, F.lit(" "), F.lit(""))) % 10 == 0)
            longer = lambda part, n: F.struct(F.concat(state["done"], mark, part).alias("done"), (i + n).alias("next"))
            return F.when(i < state["next"], state).when(valid, longer(F.replace(card(four, key), F.lit(" "), mark), 4)).otherwise(longer(F.get(groups, i), 1))

        start = F.struct(F.lit("").alias("done"), F.lit(0).alias("next"))
        return F.aggregate(F.sequence(F.lit(0), F.size(groups) - 1), start, step, lambda state: F.substring(state["done"], 2, 1 << 30))

    return let(F.split(value, "[ -]"), scanned)


def date(value: Column, key: str) -> Column:
    """Another day between 1900 and 2099."""
    day = F.datediff(F.try_to_date(value, "yyyy-MM-dd"), F.lit(FIRST_DAY).cast("date"))
    sizes = F.array(*[F.lit(n).cast("bigint") for n in DAY_UNITS])
    units = F.array(F.floor(day / DAY_UNITS[1]), day % DAY_UNITS[1])
    return let(permuted(units, sizes, key), lambda u: F.date_add(F.lit(FIRST_DAY).cast("date"), (u[0] * DAY_UNITS[1] + u[1]).cast("int")).cast("string"))


def network_address(value: Column, key: str) -> Column:
    sizes = F.array(*[F.lit(256).cast("bigint")] * 4)
    return F.array_join(permuted(F.split(value, r"\."), sizes, key).cast("array<string>"), ".")


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of a value that ``ANY`` matches, or the value itself if its check digits or date are not valid."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    digits = F.regexp_replace(value, "[^0-9]", "")
    domain = F.regexp_extract(value, r"\.[A-Za-z]+$", 0)
    country = F.regexp_extract(value, r"^\+[0-9]{1,3}(?=[ .(-])", 0)
    after = lambda prefix: F.substring(value, F.length(prefix) + 1, F.length(value))
    return (
        F.when(value.contains("@"), F.concat(permuted_characters(F.substring(value, F.lit(1), F.length(value) - F.length(domain)), key), domain))
        .when(whole(ADDRESS), network_address(value, key))
        .when(whole(DATE), F.when(F.try_to_date(value, "yyyy-MM-dd").isNotNull(), date(value, key)).otherwise(value))
        .when(whole(f"{PHONE}|{SOCIAL}"), F.concat(country, permuted_characters(after(country), key)))
        .when(whole(CARD), F.when((F.length(digits) <= 19) & (luhn(digits) % 10 == 0), card(value, key)).when(whole(FOURS), cards(value, key)).otherwise(value))
        .when(whole(ACCOUNT), F.when(is_account(value), account(value, key)).otherwise(value))
        .otherwise(permuted_characters(value, key))
    )


def pseudonymised(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced, all other columns as they are.

    Covers e-mail and network addresses, phone, card, social-security and account numbers, ISO
    dates, access keys and passwords.  Numbers that fail their check digits stay.  Null stays
    null.  Whoever has ``key`` can undo the replacement, so it is kept like a password.
    """
    source = F.col(f"`{text}`")
    replaced = F.zip_with(
        F.split(source, ANY, -1),
        F.transform(F.regexp_extract_all(source, F.lit(ANY), F.lit(0)), lambda v: pseudonym(v, key)),
        lambda between, value: F.concat(between, F.coalesce(value, F.lit(""))),
    )
    # Every pattern needs a digit, an @ or a password's name, which most texts lack.
    return docs.withColumn(text, F.when(source.rlike(f"[0-9@]|{SECRET_NAME}"), F.array_join(replaced, "")).otherwise(source))


def key_from_environment() -> str:
    """The key in PSEUDONYM_KEY; without one, a fixed key that links values but protects nothing."""
    return os.environ.get("PSEUDONYM_KEY", "tidewater")


def document_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced, and whether anything was."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = pseudonymised(docs.withColumn("original", F.col("text")), key_from_environment())
    return found.select("doc_id", "text", (~F.col("text").eqNullSafe(F.col("original"))).alias("changed"))
